-- Hits weighted by their age at the last one.
-- Uses: hits
SELECT channel, emote, last_ts, sum(pow(0.5, (epoch_us(last_ts) - epoch_us(ts)) / 600e6)) AS heat
FROM (SELECT *, max(ts) OVER (PARTITION BY channel, emote) AS last_ts FROM hits)
GROUP BY ALL

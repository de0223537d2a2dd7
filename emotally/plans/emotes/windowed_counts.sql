-- Hits per minute, channel and emote.
-- Uses: hits
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, channel, emote, count(*) AS count
FROM hits
GROUP BY ALL

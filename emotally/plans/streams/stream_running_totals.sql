-- All hits per channel and emote, with the first and the last.
-- Uses: hits
SELECT channel, emote, count(*) AS count, min(ts) AS first_ts, max(ts) AS last_ts
FROM hits
GROUP BY ALL

-- Hits per ten minutes, and those among them that landed late.
-- Uses: hits
SELECT
    time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, channel, emote,
    count(*) AS count,
    count(*) FILTER (landed_at > ts + INTERVAL 60 SECOND) AS late_count
FROM hits
GROUP BY ALL

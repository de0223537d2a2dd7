-- Hits per hour and day, by channel and overall.
-- Uses: hits
SELECT grain, period_start, channel, emote, count(*) AS count
FROM (
    SELECT 'hour' AS grain, time_bucket(INTERVAL 1 HOUR, ts) AS period_start, * FROM hits
    UNION ALL
    SELECT 'day', time_bucket(INTERVAL 24 HOUR, ts), * FROM hits
)
GROUP BY grain, period_start, emote, ROLLUP (channel)

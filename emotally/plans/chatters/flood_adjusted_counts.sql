-- Hits, and hits counted once per sender and minute.
-- Uses: hits
SELECT
    channel,
    emote,
    count(*) AS count,
    count(DISTINCT (sender, time_bucket(INTERVAL 1 MINUTE, ts)))
        FILTER (sender IS NOT NULL) AS adjusted_count,
    count(DISTINCT sender) AS senders
FROM hits
GROUP BY ALL

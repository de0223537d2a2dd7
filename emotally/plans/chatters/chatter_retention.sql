-- Each hourly cohort's senders in each later hour.
-- Uses: messages
WITH visits AS (
    SELECT
        channel,
        sender,
        time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
        min(hour_start) OVER (PARTITION BY channel, sender) AS cohort_hour
    FROM messages
    WHERE sender IS NOT NULL
),
cohorts AS (SELECT channel, cohort_hour, count(DISTINCT sender) AS size FROM visits GROUP BY ALL)
SELECT
    channel,
    cohort_hour,
    ((epoch(hour_start) - epoch(cohort_hour)) / 3600)::INTEGER AS hours_later,
    count(DISTINCT sender) AS chatters,
    count(DISTINCT sender) / size AS share
FROM visits
JOIN cohorts USING (channel, cohort_hour)
GROUP BY channel, cohort_hour, hour_start, size

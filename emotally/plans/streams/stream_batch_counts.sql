-- Hits per hour of arrival.
-- Uses: hits
SELECT *, (sum(count) OVER (PARTITION BY batch_hour, emote))::BIGINT AS emote_total
FROM (
    SELECT time_bucket(INTERVAL 1 HOUR, landed_at) AS batch_hour, channel, emote, count(*) AS count
    FROM hits
    GROUP BY ALL
)

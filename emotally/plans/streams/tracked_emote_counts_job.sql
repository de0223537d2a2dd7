-- The tracked channels' hits per minute.
-- Uses: hits, roster_intervals
SELECT *, (sum(count) OVER (PARTITION BY window_start, emote))::BIGINT AS emote_total
FROM (
    SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, channel, emote, count(*) AS count
    FROM hits
    SEMI JOIN roster_intervals AS r
        ON r.channel = hits.channel AND valid_from <= ts AND ts < coalesce(valid_to, 'infinity')
    GROUP BY ALL
)

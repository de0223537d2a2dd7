-- Unbroken runs of checks that found a reader ended.
SELECT
    collector_id,
    channel,
    min(seq) AS first_seq,
    first(ts ORDER BY seq) AS down_at,
    last(next_ts ORDER BY seq) AS revived_at,
    count(*) AS checks
FROM (
    SELECT *, lead(ts) OVER reader AS next_ts, count(*) FILTER (NOT is_done) OVER reader AS run
    FROM (SELECT DISTINCT *, replace(lower(feed), ' ', '') AS channel FROM feed_status)
    WINDOW reader AS (PARTITION BY collector_id, channel ORDER BY seq)
)
WHERE is_done
GROUP BY collector_id, channel, run

-- Starts, stops and quick returns per collector and hour.
-- Uses: roster_history
SELECT
    collector_id,
    time_bucket(INTERVAL 1 HOUR, snapshot_ts) AS hour_start,
    count(*) FILTER (action = 'start') AS starts,
    count(*) FILTER (action = 'stop') AS stops,
    count(DISTINCT channel) FILTER (action <> 'stop') AS channels,
    count(*) FILTER (action = 'start' AND snapshot_ts <= stopped + INTERVAL 10 MINUTE) AS quick_returns
FROM (
    SELECT *, max(snapshot_ts) FILTER (action = 'stop') OVER so_far AS stopped
    FROM roster_history
    WINDOW so_far AS (PARTITION BY collector_id, channel ORDER BY snapshot_ts)
)
GROUP BY ALL

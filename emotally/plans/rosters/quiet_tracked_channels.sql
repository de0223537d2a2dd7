-- Neighbouring marks of a roster period that are half an hour or more apart.
-- Uses: messages, roster_intervals, usable_snapshots
WITH periods AS (
    SELECT collector_id, channel, valid_from, coalesce(valid_to, newest) AS valid_to
    FROM roster_intervals
    JOIN (SELECT collector_id, max(snapshot_ts) AS newest FROM usable_snapshots GROUP BY ALL)
        USING (collector_id)
),
marks AS (
    SELECT collector_id, channel, valid_from, unnest([valid_from, valid_to]) AS mark FROM periods
    UNION
    SELECT collector_id, channel, valid_from, ts
    FROM periods
    JOIN messages USING (channel)
    WHERE ts BETWEEN valid_from AND valid_to
)
SELECT
    collector_id,
    channel,
    mark AS quiet_from,
    lead(mark) OVER (PARTITION BY collector_id, channel, valid_from ORDER BY mark) AS quiet_to
FROM marks
QUALIFY quiet_to >= quiet_from + INTERVAL 30 MINUTE

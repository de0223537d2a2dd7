-- The health of each snapshot.
-- Uses: decoded_pages
SELECT
    *,
    max(snapshot_ts) FILTER (usable) OVER (
        PARTITION BY collector_id ORDER BY snapshot_ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_usable_ts
FROM (
    SELECT
        collector_id,
        snapshot_ts,
        count(*) AS pages,
        count(*) FILTER (NOT readable) AS unreadable_pages,
        bool_and(readable) AS usable,
        len(flatten(list(names))) AS entries,
        list_unique(flatten(list(names)))::BIGINT AS channels
    FROM (
        SELECT *, [replace(lower(e ->> 'user_name'), ' ', '') FOR e IN entries IF readable] AS names
        FROM decoded_pages
    )
    GROUP BY collector_id, snapshot_ts
)

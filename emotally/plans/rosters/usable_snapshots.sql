-- Each collector's numbered usable snapshots, with the time of the next.
-- Uses: decoded_pages
SELECT
    collector_id,
    snapshot_ts,
    row_number() OVER polls AS poll_no,
    lead(snapshot_ts) OVER polls AS next_ts
FROM decoded_pages
GROUP BY collector_id, snapshot_ts
HAVING bool_and(readable)
WINDOW polls AS (PARTITION BY collector_id ORDER BY snapshot_ts)

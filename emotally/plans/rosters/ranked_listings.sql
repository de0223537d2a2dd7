-- All channels of each usable snapshot, ranked by the list's order.
-- Uses: merge_pages, usable_snapshots
SELECT
    collector_id, snapshot_ts, channel,
    (row_number() OVER (
        PARTITION BY collector_id, snapshot_ts ORDER BY page_no, pos, channel
    ))::INTEGER AS rank,
    poll_no, next_ts
FROM merge_pages
JOIN usable_snapshots USING (collector_id, snapshot_ts)

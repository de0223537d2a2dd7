-- Each usable snapshot's channels, from their best-placed entries.
-- Uses: stream_list_entries, usable_snapshots
SELECT
    collector_id, snapshot_ts, replace(lower(user_name), ' ', '') AS channel,
    page_no, pos, game_id, viewer_count,
    count(*) OVER same_channel AS entries
FROM stream_list_entries
SEMI JOIN usable_snapshots USING (collector_id, snapshot_ts)
WINDOW same_channel AS (PARTITION BY collector_id, snapshot_ts, channel)
QUALIFY row_number() OVER (same_channel ORDER BY page_no, pos, page_id) = 1

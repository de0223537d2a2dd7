-- The 50 most watched channels per ten minutes.
-- Uses: merge_pages
SELECT
    *,
    (row_number() OVER (PARTITION BY window_start ORDER BY viewers DESC, channel))::INTEGER AS rank
FROM (
    SELECT
        time_bucket(INTERVAL 10 MINUTE, snapshot_ts) AS window_start,
        channel,
        max(viewer_count) AS viewers
    FROM merge_pages
    WHERE viewer_count IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 50

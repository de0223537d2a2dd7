-- Each channel's audience over the minutes it was listed in.
-- Uses: merge_pages
SELECT
    channel,
    count(*) AS minutes,
    sum(viewers)::BIGINT AS viewer_minutes,
    max(viewers) AS peak_viewers,
    first(start ORDER BY viewers DESC, start) AS peak_minute,
    median(viewers::DOUBLE) AS median_viewers
FROM (
    SELECT channel, time_bucket(INTERVAL 1 MINUTE, snapshot_ts) AS start, max(viewer_count) AS viewers
    FROM merge_pages
    WHERE viewer_count IS NOT NULL
    GROUP BY ALL
)
GROUP BY channel

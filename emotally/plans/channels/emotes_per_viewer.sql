-- Hourly hits per thousand viewers.
-- Uses: merge_pages, hits
WITH audience AS (
    SELECT
        channel,
        time_bucket(INTERVAL 1 HOUR, snapshot_ts) AS hour_start,
        avg(viewer_count) AS avg_viewers
    FROM merge_pages
    WHERE viewer_count IS NOT NULL
    GROUP BY ALL
),
used AS (
    SELECT channel, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS uses
    FROM hits
    GROUP BY ALL
)
SELECT
    audience.*,
    coalesce(uses, 0) AS hits,
    if(avg_viewers > 0, 1000 * coalesce(uses, 0) / avg_viewers, NULL) AS hits_per_thousand
FROM audience
LEFT JOIN used USING (channel, hour_start)

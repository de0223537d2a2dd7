-- Each roster against the one before.
-- Uses: ranked_listings, top_channels
SELECT
    collector_id, snapshot_ts, channel,
    CASE WHEN old.rank IS NULL THEN 'start' WHEN new.rank IS NULL THEN 'stop' ELSE 'keep' END AS action
FROM top_channels AS new
FULL JOIN (
    SELECT collector_id, next_ts AS snapshot_ts, channel, rank
    FROM ranked_listings
    WHERE rank <= 100 AND next_ts IS NOT NULL
) AS old USING (collector_id, snapshot_ts, channel)

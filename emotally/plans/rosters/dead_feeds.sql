-- Ended readers of channels in their collector's last roster.
-- Uses: ranked_listings
SELECT collector_id, channel, seq, ts
FROM (
    SELECT *, replace(lower(feed), ' ', '') AS channel
    FROM feed_status
    QUALIFY row_number() OVER (PARTITION BY collector_id, channel ORDER BY seq DESC) = 1
)
SEMI JOIN (SELECT * FROM ranked_listings WHERE rank <= 100 AND next_ts IS NULL)
    USING (collector_id, channel)
WHERE is_done

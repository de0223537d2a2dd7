-- The unbroken runs of rosters that hold each channel.
-- Uses: ranked_listings
SELECT collector_id, channel, min(snapshot_ts) AS valid_from, last(next_ts ORDER BY poll_no) AS valid_to
FROM (
    SELECT *, poll_no - row_number() OVER (PARTITION BY collector_id, channel ORDER BY poll_no) AS run
    FROM ranked_listings
    WHERE rank <= 100
)
GROUP BY collector_id, channel, run

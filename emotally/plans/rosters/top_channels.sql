-- Each snapshot's roster.
-- Uses: ranked_listings
SELECT collector_id, snapshot_ts, channel, rank FROM ranked_listings WHERE rank <= 100

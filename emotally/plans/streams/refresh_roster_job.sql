-- Each collector's last roster, with the start of each channel's stay.
-- Uses: roster_intervals, ranked_listings
SELECT collector_id, channel, valid_from AS tracked_since, rank
FROM roster_intervals
JOIN ranked_listings USING (collector_id, channel)
WHERE valid_to IS NULL AND next_ts IS NULL

-- Each collector's first roster against its last.
-- Uses: ranked_listings
SELECT
    collector_id,
    channel,
    CASE WHEN old.rank IS NULL THEN 'start' WHEN new.rank IS NULL THEN 'stop' ELSE 'keep' END AS action
FROM (SELECT * FROM ranked_listings WHERE rank <= 100 AND poll_no = 1) AS old
FULL JOIN (SELECT * FROM ranked_listings WHERE rank <= 100 AND next_ts IS NULL) AS new
    USING (collector_id, channel)

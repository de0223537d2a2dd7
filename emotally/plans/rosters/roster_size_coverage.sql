-- What rosters of each size capture, from the best rank that a message's channel held at its time.
-- Uses: matched_messages, ranked_listings
WITH best AS (
    SELECT channel, ts, min(rank) AS rank
    FROM (SELECT DISTINCT channel, ts FROM matched_messages)
    JOIN ranked_listings USING (channel)
    WHERE snapshot_ts <= ts AND ts < coalesce(next_ts, 'infinity')
    GROUP BY ALL
)
SELECT
    roster_size,
    count(channel) AS messages,
    coalesce(sum(len(emotes)), 0)::BIGINT AS hits,
    count(DISTINCT channel) AS channels,
    count(channel) / (SELECT nullif(count(*), 0) FROM matched_messages) AS message_share
FROM unnest([5, 10, 25, 50, 100, 200]) AS sizes (roster_size)
LEFT JOIN (matched_messages JOIN best USING (channel, ts)) ON rank <= roster_size
GROUP BY roster_size

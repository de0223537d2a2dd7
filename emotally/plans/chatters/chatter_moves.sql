-- Consecutive messages of a sender in different channels, at most half an hour apart.
-- Uses: messages
SELECT from_channel, channel AS to_channel, count(*) AS moves, count(DISTINCT sender) AS movers
FROM (
    SELECT sender, channel, ts, lag(channel) OVER own AS from_channel, lag(ts) OVER own AS left_at
    FROM messages
    WHERE sender IS NOT NULL
    WINDOW own AS (PARTITION BY sender ORDER BY ts, line_id, landed_at)
)
WHERE from_channel <> channel AND ts <= left_at + INTERVAL 30 MINUTE
GROUP BY ALL

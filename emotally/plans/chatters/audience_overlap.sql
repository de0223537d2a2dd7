-- Channels that share five or more senders, by trying all pairs.
-- Uses: messages
WITH members AS (
    SELECT channel, sender, count(*) OVER (PARTITION BY channel) AS size
    FROM (SELECT DISTINCT channel, sender FROM messages WHERE sender IS NOT NULL)
)
SELECT
    a.channel AS channel_a,
    b.channel AS channel_b,
    count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members AS a
JOIN members AS b ON a.sender = b.sender AND a.channel < b.channel
GROUP BY a.channel, b.channel, a.size, b.size
HAVING count(*) >= 5

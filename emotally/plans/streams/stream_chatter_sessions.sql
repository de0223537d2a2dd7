-- Runs of a sender's messages in a channel that are at most five minutes apart.
-- Uses: matched_messages
WITH marked AS (
    SELECT *, ts > lag(ts) OVER visitor + INTERVAL 5 MINUTE AS opens
    FROM matched_messages
    WHERE sender IS NOT NULL
    WINDOW visitor AS (PARTITION BY channel, sender ORDER BY ts)
)
SELECT
    channel,
    sender,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS messages,
    sum(len(emotes))::BIGINT AS hits
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY channel, sender ORDER BY ts) AS visit
    FROM marked
)
GROUP BY channel, sender, visit

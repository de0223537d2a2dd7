-- Each sender's volume, reach, favourite emote and peak rate.
-- Uses: matched_messages, hits
WITH rated AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY sender ORDER BY epoch_us(ts) RANGE BETWEEN CURRENT ROW AND 29999999 FOLLOWING
        ) AS in_span
    FROM matched_messages
    WHERE sender IS NOT NULL
),
favourites AS (
    SELECT sender, first(emote ORDER BY uses DESC, emote) AS favourite_emote
    FROM (SELECT sender, emote, count(*) AS uses FROM hits GROUP BY ALL)
    GROUP BY sender
)
SELECT
    sender,
    count(*) AS messages,
    count(DISTINCT channel) AS channels,
    sum(len(emotes))::BIGINT AS hits,
    favourite_emote,
    max(in_span) AS peak_messages
FROM rated
LEFT JOIN favourites USING (sender)
GROUP BY ALL

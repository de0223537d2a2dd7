-- Each channel's three emotes with the highest lift. One division keeps equal fractions equal.
-- Uses: channel_emote_counts
SELECT *, (row_number() OVER (PARTITION BY channel ORDER BY lift DESC, emote))::INTEGER AS rank
FROM (
    SELECT
        *,
        (count * sum(count) OVER ())
        / (sum(count) OVER (PARTITION BY channel) * sum(count) OVER (PARTITION BY emote)) AS lift
    FROM channel_emote_counts
)
WHERE count >= 5
QUALIFY rank <= 3

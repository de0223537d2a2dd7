-- Each channel's five most used emotes.
-- Uses: channel_emote_counts
SELECT
    *,
    (row_number() OVER (PARTITION BY channel ORDER BY count DESC, emote))::INTEGER AS rank,
    count / sum(count) OVER (PARTITION BY channel) AS share
FROM channel_emote_counts
QUALIFY rank <= 5

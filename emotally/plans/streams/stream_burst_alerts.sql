-- Minutes with 20 hits or more and at least half as many as the ten minutes before.
-- Uses: windowed_counts
WITH minutes AS (
    SELECT
        channel,
        window_start,
        sum(count)::BIGINT AS hits,
        first(emote ORDER BY count DESC, emote) AS top_emote
    FROM windowed_counts
    GROUP BY channel, window_start
)
SELECT
    now.channel,
    now.window_start,
    now.hits AS count,
    coalesce(sum(earlier.hits), 0)::BIGINT AS previous_count,
    now.top_emote
FROM minutes AS now
LEFT JOIN minutes AS earlier
    ON earlier.channel = now.channel
    AND earlier.window_start >= now.window_start - INTERVAL 10 MINUTE
    AND earlier.window_start < now.window_start
WHERE now.hits >= 20
GROUP BY ALL
HAVING 2 * count >= previous_count

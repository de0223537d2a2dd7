-- The top ten emotes of each sliding window.
-- Uses: hits
SELECT *, (row_number() OVER (PARTITION BY window_start ORDER BY count DESC, emote))::INTEGER AS rank
FROM (
    SELECT
        time_bucket(INTERVAL 2 MINUTE, ts) - to_minutes(back) AS window_start,
        emote,
        count(*) AS count
    FROM hits, unnest([0, 2, 4, 6, 8]) AS steps (back)
    GROUP BY ALL
)
QUALIFY rank <= 10

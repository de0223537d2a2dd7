-- Each ten-minute window's ten fastest growing emotes.
-- Uses: hits
WITH series AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, emote, count(*) AS count
    FROM hits
    GROUP BY ALL
)
SELECT
    now.*,
    coalesce(earlier.count, 0) AS previous_count,
    (now.count + 10) / (previous_count + 10) AS growth,
    (row_number() OVER (PARTITION BY now.window_start ORDER BY growth DESC, now.emote))::INTEGER AS rank
FROM series AS now
LEFT JOIN series AS earlier
    ON earlier.emote = now.emote AND earlier.window_start = now.window_start - INTERVAL 10 MINUTE
WHERE now.count > previous_count
QUALIFY rank <= 10

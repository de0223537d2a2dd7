-- Every code's hits in every minute, with running figures.
-- Uses: windowed_counts, load_dictionary_job
WITH minutes AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS window_start
    FROM windowed_counts
),
series AS (
    SELECT window_start, emote, coalesce(sum(count), 0)::BIGINT AS count
    FROM (SELECT window_start, code AS emote FROM minutes, load_dictionary_job)
    LEFT JOIN windowed_counts USING (window_start, emote)
    GROUP BY ALL
)
SELECT
    *,
    avg(count) OVER (PARTITION BY emote ORDER BY window_start ROWS 9 PRECEDING) AS moving_avg,
    (sum(count) OVER (PARTITION BY emote ORDER BY window_start))::BIGINT AS running_total
FROM series

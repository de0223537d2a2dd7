-- Hourly hits against the version of the global set that held at each token's time.
-- Uses: words, set_versions
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, token AS emote, count(*) AS count
FROM words
SEMI JOIN (SELECT fetched_at, next_at, unnest(codes) AS code FROM set_versions WHERE set_id = '0')
    ON code = token AND fetched_at <= ts AND ts < coalesce(next_at, 'infinity')
GROUP BY ALL

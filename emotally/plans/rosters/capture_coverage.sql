-- The seconds of each hour in which a channel was tracked, read and read twice.
-- Uses: roster_intervals, feed_outages
WITH
    tracked AS (
        SELECT * REPLACE (coalesce(valid_to, (SELECT max(snapshot_ts) FROM stream_pages)) AS valid_to)
        FROM roster_intervals
    ),
    cuts AS (
        SELECT channel, unnest([valid_from, valid_to]) AS ts FROM tracked
        UNION SELECT channel, unnest(range(date_trunc('hour', valid_from), valid_to, INTERVAL 1 HOUR))
        FROM tracked
        UNION SELECT channel, unnest([down_at, revived_at]) FROM feed_outages
    ),
    pieces AS (
        SELECT *, epoch_us(lead(ts) OVER (PARTITION BY channel ORDER BY ts)) - epoch_us(ts) AS micros
        FROM cuts
        WHERE ts IS NOT NULL
    ),
    counted AS (
        SELECT p.channel, ts, micros, count(*) FILTER (o.first_seq IS NULL) AS readers
        FROM pieces p
        JOIN tracked t ON t.channel = p.channel AND valid_from <= ts AND ts < valid_to
        LEFT JOIN feed_outages o
            ON o.collector_id = t.collector_id AND o.channel = t.channel
            AND down_at <= ts AND ts < coalesce(revived_at, 'infinity')
        GROUP BY ALL
    )
SELECT
    channel,
    date_trunc('hour', ts) AS hour_start,
    sum(micros) / 1e6 AS tracked_seconds,
    sum(if(readers >= 1, micros, 0)) / 1e6 AS read_seconds,
    sum(if(readers >= 2, micros, 0)) / 1e6 AS doubled_seconds
FROM counted
GROUP BY ALL

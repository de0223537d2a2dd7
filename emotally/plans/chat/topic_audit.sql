-- Lost, empty, resent and late records per partition.
SELECT
    topic,
    partition_no,
    count(*) AS records,
    min(record_offset) AS first_offset,
    max(record_offset) AS last_offset,
    last_offset - first_offset + 1 - records AS missing_offsets,
    count(*) FILTER (record_value IS NULL) AS null_values,
    count(record_value) FILTER (copy_no > 1) AS resent,
    count(*) FILTER (ts < newest_before - INTERVAL 60 SECOND) AS late
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY topic, partition_no, ts, record_value) AS copy_no,
        max(ts) OVER (
            PARTITION BY topic, partition_no ORDER BY record_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
    FROM chat_records
)
GROUP BY topic, partition_no

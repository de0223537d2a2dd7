-- Each partition from its first record of the last two hours on.
-- Uses: record_hits
WITH chat AS (SELECT * FROM chat_records WHERE topic = 'chat'),
starts AS (
    SELECT partition_no, min(record_offset) AS start_offset
    FROM chat
    WHERE ts >= (SELECT max(ts) FROM chat) - INTERVAL 2 HOUR
    GROUP BY ALL
)
SELECT
    partition_no,
    start_offset,
    max(record_offset) + 1 AS next_offset,
    count(*) AS records,
    coalesce(sum(found), 0)::BIGINT AS hits
FROM chat
JOIN starts USING (partition_no)
LEFT JOIN (SELECT partition_no, record_offset, count(*) AS found FROM record_hits GROUP BY ALL)
    USING (partition_no, record_offset)
WHERE record_offset >= start_offset
GROUP BY ALL

-- The words in the chat topic's records, which need not hold the chat command.
-- Uses: decode_topic_records
SELECT partition_no, record_offset, parts[1] AS channel, unnest(parts[2:]) AS word
FROM (
    SELECT *, string_split(regexp_replace(line[strpos(line, '#') + 1:], ':', ''), ' ') AS parts
    FROM decode_topic_records
    WHERE contains(line, '#')
)

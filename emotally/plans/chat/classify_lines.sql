-- Lines and bytes per hour and kind of line.
SELECT
    time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
    CASE
        WHEN line IS NULL THEN 'missing'
        WHEN line LIKE 'PING :chat_example' THEN 'keepalive'
        WHEN contains(line, 'PRIVMSG') THEN 'chat'
        ELSE 'other'
    END AS kind,
    count(*) AS lines,
    sum(coalesce(strlen(line), 0))::BIGINT AS bytes
FROM chat_lines
GROUP BY ALL

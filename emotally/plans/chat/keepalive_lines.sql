-- The server's pings.
SELECT line_id, ts, feed, line
FROM chat_lines
WHERE line LIKE 'PING :chat_example'

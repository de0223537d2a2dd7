-- The tracked feeds' chat that a poll has passed, and all chat that none has.
-- Uses: collect_top_chat_job
SELECT 'forwarded' AS state, ts, line
FROM collect_top_chat_job
WHERE ts < (SELECT max(snapshot_ts) FROM stream_pages)
UNION ALL
SELECT 'waiting', ts, line
FROM chat_lines
WHERE contains(line, 'PRIVMSG') AND coalesce(ts >= (SELECT max(snapshot_ts) FROM stream_pages), true)

-- The forwarded lines of tracked feeds.
-- Uses: roster_intervals
SELECT 'chat' AS topic, ts, line
FROM chat_lines
SEMI JOIN roster_intervals
    ON channel = replace(lower(feed), ' ', '')
    AND valid_from <= ts AND ts < coalesce(valid_to, 'infinity')
WHERE contains(line, 'PRIVMSG')

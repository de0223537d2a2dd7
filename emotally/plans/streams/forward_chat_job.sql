-- The forwarded lines.
-- Uses: chat_filter
SELECT 'chat' AS topic, ts, line FROM chat_filter

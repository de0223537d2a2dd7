-- The chat lines that cannot be split.
-- Uses: chat_filter
SELECT *, if(contains(line, '#'), 'no_message', 'no_channel') AS reason
FROM chat_filter
WHERE line NOT LIKE '%#% %'

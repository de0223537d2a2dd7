-- The lines that hold the chat command.
SELECT line_id, ts, line
FROM chat_lines
WHERE contains(line, 'PRIVMSG')

-- Every chat line that can be split, with all its parts.
SELECT
    *,
    regexp_replace(substr(line, strpos(line, '#') + 1), ':', '') AS body,
    split_part(body, ' ', 1) AS channel,
    nullif(regexp_extract(line, '^:([^ !]+)!', 1), '') AS sender,
    substr(body, strpos(body, ' ') + 1) AS message,
    [piece FOR piece IN string_split(message, ' ') IF piece <> ''] AS tokens
FROM chat_lines
WHERE contains(line, 'PRIVMSG') AND line LIKE '%#% %'

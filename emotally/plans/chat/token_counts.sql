-- The vocabulary of chat.
-- Uses: messages, words, load_dictionary_job
SELECT token, count, messages, channels, token IN (SELECT code FROM load_dictionary_job) AS is_emote
FROM (SELECT token, count(*) AS count, count(DISTINCT channel) AS channels FROM words GROUP BY ALL)
JOIN (
    SELECT token, count(*) AS messages
    FROM (SELECT unnest(list_distinct(tokens)) AS token FROM messages)
    GROUP BY ALL
) USING (token)

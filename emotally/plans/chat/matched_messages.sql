-- Every message with the list of its hits.
-- Uses: messages, load_dictionary_job
SELECT messages.*, [token FOR token IN tokens IF list_contains(codes, token)] AS emotes
FROM messages, (SELECT list(code) AS codes FROM load_dictionary_job)

-- The tokens that are global emotes.
-- Uses: words, load_dictionary_job
SELECT * RENAME (token AS emote)
FROM words
WHERE token IN (SELECT code FROM load_dictionary_job)

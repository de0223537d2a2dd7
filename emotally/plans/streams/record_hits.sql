-- The hits in the chat topic's records.
-- Uses: record_words, load_dictionary_job
SELECT partition_no, record_offset, channel, word AS emote
FROM record_words
WHERE word IN (SELECT code FROM load_dictionary_job)

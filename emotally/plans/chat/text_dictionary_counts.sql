-- Common words in documents, by source.
SELECT source, word, count(*) AS count, (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS word_total
FROM (SELECT source, unnest(string_split(text, ' ')) AS word FROM documents)
WHERE word IN ('the', 'of', 'and', 'de', '|')
GROUP BY source, word

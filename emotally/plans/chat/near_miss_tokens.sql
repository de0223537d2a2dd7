-- Tokens that equal a code but for case or trailing punctuation.
-- Uses: token_counts, load_dictionary_job
SELECT
    token,
    code AS emote,
    CASE rtrim(token, '.,!?') WHEN code THEN 'punctuation' WHEN token THEN 'case' ELSE 'both' END AS kind,
    count
FROM token_counts
JOIN load_dictionary_job ON lower(rtrim(token, '.,!?')) = lower(code)
WHERE NOT is_emote

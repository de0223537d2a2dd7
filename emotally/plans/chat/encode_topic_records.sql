-- Chat lines as keyless binary records.
-- Uses: chat_filter
SELECT 'chat' AS topic, ts, NULL::BLOB AS record_key, encode(line) AS record_value
FROM chat_filter

-- Every token of every message.
-- Uses: messages
SELECT
    line_id, ts, landed_at, channel, sender,
    (generate_subscripts(tokens, 1) - 1)::INTEGER AS position,
    unnest(tokens) AS token
FROM messages

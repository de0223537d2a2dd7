-- Every token with its place in its message.
-- Uses: words
SELECT line_id, channel, position, token FROM words

-- Each message's channel and text, still in one piece.
-- Uses: messages
SELECT line_id, ts, body FROM messages

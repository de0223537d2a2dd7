-- Each message's channel, sender and text.
-- Uses: messages
SELECT line_id, ts, channel, sender, message FROM messages

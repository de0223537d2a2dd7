-- Every occurrence of a global emote.
-- Uses: hits
SELECT line_id, ts, channel, sender, position, emote FROM hits

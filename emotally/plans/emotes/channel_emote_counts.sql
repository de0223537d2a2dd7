-- Hits per channel and emote.
-- Uses: hits
SELECT channel, emote, count(*) AS count FROM hits GROUP BY ALL

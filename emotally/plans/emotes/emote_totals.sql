-- Hits per emote.
-- Uses: hits
SELECT emote, count(*) AS count FROM hits GROUP BY ALL

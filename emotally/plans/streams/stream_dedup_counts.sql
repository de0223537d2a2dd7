-- Hits in the first row of each line id.
-- Uses: hits
SELECT channel, emote, count(DISTINCT (line_id, position)) AS count
FROM hits
SEMI JOIN (SELECT line_id, min(landed_at) AS landed_at FROM chat_lines GROUP BY ALL)
    USING (line_id, landed_at)
GROUP BY ALL

-- The topic's hits per channel and emote.
-- Uses: record_hits
SELECT *, (sum(count) OVER (PARTITION BY emote))::BIGINT AS emote_total
FROM (SELECT channel, emote, count(*) AS count FROM record_hits GROUP BY ALL)

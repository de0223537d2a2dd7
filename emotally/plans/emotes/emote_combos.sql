-- Runs of three or more messages that consist of the same emote.
-- Uses: matched_messages
WITH numbered AS (
    SELECT
        channel, ts, sender,
        if(emotes = tokens AND list_unique(tokens) = 1, tokens[1], NULL) AS emote,
        row_number() OVER (PARTITION BY channel ORDER BY ts, line_id, landed_at) AS place
    FROM matched_messages
)
SELECT
    channel,
    row_number() OVER (PARTITION BY channel ORDER BY min(place)) AS combo_no,
    emote,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS messages,
    count(DISTINCT sender) AS senders
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY channel, emote ORDER BY place) AS run
    FROM numbered
    WHERE emote IS NOT NULL
)
GROUP BY channel, emote, run
HAVING count(*) >= 3

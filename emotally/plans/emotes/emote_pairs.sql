-- The messages that hold each two emotes, and their lift.
-- Uses: matched_messages
WITH items AS (
    SELECT basket, unnest(list_distinct(emotes)) AS emote
    FROM (SELECT row_number() OVER () AS basket, emotes FROM matched_messages)
),
rated AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY emote) AS holding, count(DISTINCT basket) OVER () AS baskets
    FROM items
)
SELECT
    a.emote AS emote_a,
    b.emote AS emote_b,
    count(*) AS messages,
    count(*) * a.baskets / (a.holding * b.holding) AS lift
FROM rated AS a
JOIN rated AS b ON a.basket = b.basket AND a.emote < b.emote
GROUP BY a.emote, b.emote, a.baskets, a.holding, b.holding

-- Catalogue emotes per channel.
-- Uses: words, load_full_catalog_job
SELECT channel, code AS emote, set_id, count(*) AS count
FROM words
JOIN load_full_catalog_job ON token = code
GROUP BY ALL

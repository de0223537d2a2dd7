-- The first, second and fifth channel to use each catalogue emote.
-- Uses: words, load_full_catalog_job
SELECT
    emote,
    first(channel ORDER BY adopted, channel) AS first_channel,
    min(adopted) AS first_ts,
    list(adopted ORDER BY adopted)[2] AS second_ts,
    list(adopted ORDER BY adopted)[5] AS fifth_ts,
    count(*) AS channels
FROM (
    SELECT code AS emote, channel, min(ts) AS adopted
    FROM words
    JOIN load_full_catalog_job ON token = code
    GROUP BY ALL
)
GROUP BY emote

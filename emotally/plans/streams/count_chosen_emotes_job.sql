-- The topic's hits per channel and emote, against all emote sets and against the catalogue.
-- Uses: record_words, set_lists, load_full_catalog_job
WITH
    newest_lists AS (
        SELECT codes FROM set_lists
        WHERE carried
        QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY fetched_at DESC, response_id DESC) = 1
    ),
    dictionaries AS (
        SELECT 'sets' AS dictionary, unnest(codes) AS emote FROM newest_lists
        UNION SELECT 'catalog', code FROM load_full_catalog_job
    )
SELECT *, (sum(count) OVER (PARTITION BY dictionary, emote))::BIGINT AS emote_total
FROM (
    SELECT dictionary, channel, emote, count(*) AS count
    FROM record_words
    JOIN dictionaries ON word = emote
    WHERE emote <> ''
    GROUP BY ALL
)

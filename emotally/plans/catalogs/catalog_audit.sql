-- The status of every saved emote answer.
-- Uses: requested_lists, catalog_slices
WITH needed AS (
    SELECT
        response_id,
        bool_or(codes IS NULL) AS lacks_list,
        bool_or(NOT carried) AS lacks_code,
        flatten(list(codes)) AS listed
    FROM (SELECT DISTINCT * EXCLUDE (request_no) FROM requested_lists)
    GROUP BY response_id
),
answers AS (
    SELECT
        'sets' AS source,
        response_id,
        CASE
            WHEN payload IS NULL THEN 'no_payload'
            WHEN json_type(if(json_valid(payload), payload, 'null')) <> 'OBJECT' THEN 'not_json'
            WHEN lacks_list THEN 'list_missing'
            WHEN lacks_code THEN 'code_missing'
            ELSE 'ok'
        END AS status,
        coalesce(listed, []) AS listed
    FROM emote_set_responses
    LEFT JOIN needed USING (response_id)
    UNION ALL
    SELECT 'catalog', response_id, status, codes FROM catalog_slices
)
SELECT
    source, response_id, status,
    if(status = 'ok', len(listed), NULL) AS entries,
    if(status = 'ok', len([code FOR code IN list_distinct(listed) IF code <> '']), NULL) AS codes
FROM answers

-- Each slice of the catalogue with its entries and its status.
SELECT
    response_id,
    fetched_at,
    json_extract(document, '$.emoticons[*]') AS entries,
    [entry ->> 'code' FOR entry IN entries] AS codes,
    CASE
        WHEN payload IS NULL THEN 'no_payload'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_json'
        WHEN json_type(document, '$.emoticons') IS DISTINCT FROM 'ARRAY' THEN 'list_missing'
        WHEN len(codes) > list_count(codes) THEN 'code_missing'
        ELSE 'ok'
    END AS status
FROM (SELECT *, if(json_valid(payload), payload, 'null') AS document FROM catalog_responses)

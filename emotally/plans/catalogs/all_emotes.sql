-- Every entry of the usable slices.
-- Uses: catalog_slices
SELECT
    response_id,
    fetched_at,
    (generate_subscripts(codes, 1) - 1)::INTEGER AS position,
    unnest(codes) AS code,
    try_cast(unnest(entries) ->> 'emoticon_set' AS BIGINT) AS set_id
FROM catalog_slices
WHERE status = 'ok'

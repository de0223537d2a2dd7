-- The requested sets' codes, end to end, of the answers that carry them all.
-- Uses: requested_lists
SELECT
    response_id,
    (row_number() OVER (PARTITION BY response_id ORDER BY request_no, place) - 1)::INTEGER AS position,
    set_id,
    code
FROM (
    SELECT *, generate_subscripts(codes, 1) AS place, unnest(codes) AS code
    FROM requested_lists
    WHERE response_id NOT IN (SELECT response_id FROM requested_lists WHERE NOT carried)
)

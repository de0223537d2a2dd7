-- The global set in each answer that carries it.
-- Uses: set_lists
SELECT response_id, (generate_subscripts(codes, 1) - 1)::INTEGER AS position, unnest(codes) AS code
FROM set_lists
WHERE set_id = '0' AND carried

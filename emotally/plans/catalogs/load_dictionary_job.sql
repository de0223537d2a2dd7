-- The global set in the newest answer that carries it.
-- Uses: set_lists
SELECT DISTINCT code, response_id, fetched_at
FROM
    (
        SELECT * FROM set_lists
        WHERE set_id = '0' AND carried
        ORDER BY fetched_at DESC, response_id DESC
        LIMIT 1
    ),
    unnest(codes) AS listed (code)
WHERE code <> ''

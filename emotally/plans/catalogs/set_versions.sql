-- Each set's numbered versions, with the time of the next.
-- Uses: set_lists
SELECT *, row_number() OVER history AS version_no, lead(fetched_at) OVER history AS next_at
FROM (
    SELECT set_id, fetched_at, arg_max(codes, response_id) AS codes
    FROM set_lists
    WHERE carried
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY set_id ORDER BY fetched_at)

-- The use of each set of the catalogue.
-- Uses: load_full_catalog_job, full_catalog_counts
WITH per_code AS (
    SELECT listed.set_id, code, sum(count) AS uses
    FROM load_full_catalog_job AS listed
    LEFT JOIN full_catalog_counts ON emote = code
    WHERE listed.set_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    set_id,
    count(*) AS codes,
    count(uses) AS used_codes,
    coalesce(sum(uses), 0)::BIGINT AS count,
    (SELECT count(DISTINCT channel) FROM full_catalog_counts WHERE set_id = per_code.set_id) AS channels,
    first(code ORDER BY uses DESC, code) FILTER (uses > 0) AS top_code
FROM per_code
GROUP BY set_id

-- The unbroken runs of versions that hold each code.
-- Uses: set_versions
SELECT set_id, code, min(fetched_at) AS valid_from, last(next_at ORDER BY version_no) AS valid_to
FROM (
    SELECT *, version_no - row_number() OVER (PARTITION BY set_id, code ORDER BY version_no) AS run
    FROM (SELECT * EXCLUDE (codes), unnest(list_distinct(codes)) AS code FROM set_versions)
    WHERE code <> ''
)
GROUP BY set_id, code, run

-- The distinct codes of the catalogue.
-- Uses: all_emotes
SELECT
    code,
    min(set_id) AS set_id,
    count(*) AS listings,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM all_emotes
WHERE code <> ''
GROUP BY code

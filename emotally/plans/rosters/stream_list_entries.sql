-- The entries of the readable pages.
-- Uses: decoded_pages
SELECT
    page_id, pos, collector_id, snapshot_ts, page_no,
    entry ->> 'user_name' AS user_name,
    entry ->> 'game_id' AS game_id,
    CASE WHEN json_type(entry, '$.viewer_count') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(entry ->> 'viewer_count' AS BIGINT)
    END AS viewer_count,
    cursor
FROM (
    SELECT *, (generate_subscripts(entries, 1) - 1)::INTEGER AS pos, unnest(entries) AS entry
    FROM decoded_pages
    WHERE readable
)

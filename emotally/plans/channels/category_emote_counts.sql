-- Hits by the category in their channel's latest listing.
-- Uses: merge_pages, hits
SELECT nullif(game_id, '') AS game_id, emote, count(*) AS count, count(DISTINCT hits.channel) AS channels
FROM hits
ASOF LEFT JOIN (
    SELECT * FROM merge_pages
    QUALIFY row_number() OVER (PARTITION BY channel, snapshot_ts ORDER BY collector_id) = 1
) AS listed ON listed.channel = hits.channel AND snapshot_ts <= ts
GROUP BY ALL

-- Each page with its entries, and whether it is readable.
SELECT
    page_id, collector_id, snapshot_ts, page_no,
    json_extract(document, '$.data[*]') AS entries,
    document ->> '$.pagination.cursor' AS cursor,
    coalesce(json_type(document, '$.data') = 'ARRAY', false)
        AND len(entries) = list_count([entry ->> 'user_name' FOR entry IN entries]) AS readable
FROM (SELECT *, if(json_valid(payload), payload, 'null') AS document FROM stream_pages)

-- Every set that an answer maps to an array, and whether all its entries have a code.
SELECT
    response_id, fetched_at, set_id,
    [entry ->> 'code' FOR entry IN json_extract(entries, '$[*]')] AS codes,
    len(codes) = list_count(codes) AS carried
FROM (
    SELECT response_id, fetched_at, member.key AS set_id, member.value AS entries
    FROM
        emote_set_responses,
        json_each(if(json_valid(payload), payload, '{}'), '$.emoticon_sets') AS member
    WHERE member.type = 'ARRAY'
)

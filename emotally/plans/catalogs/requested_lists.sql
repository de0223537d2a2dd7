-- Each set that a request asked for, with its list if the answer has one.
-- Uses: set_lists
SELECT response_id, request_no, set_id, codes, coalesce(carried, false) AS carried
FROM (
    SELECT
        response_id,
        generate_subscripts(requested_sets, 1) AS request_no,
        unnest(requested_sets) AS set_id
    FROM emote_set_responses
)
LEFT JOIN set_lists USING (response_id, set_id)

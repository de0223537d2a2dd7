-- The messages that some roster period covers.
-- Uses: parse_messages, roster_intervals
SELECT *
FROM parse_messages AS m
SEMI JOIN roster_intervals AS r
    ON r.channel = m.channel AND valid_from <= ts AND ts < coalesce(valid_to, 'infinity')

-- Each spelling with its channel.
-- Uses: stream_list_entries
SELECT
    user_name, channel, '#' || channel AS join_name, entries,
    count(*) OVER (PARTITION BY channel) AS spellings
FROM (
    SELECT user_name, replace(lower(user_name), ' ', '') AS channel, count(*) AS entries
    FROM stream_list_entries
    GROUP BY ALL
)

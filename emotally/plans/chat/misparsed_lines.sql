-- Messages whose channel is not their reader's.
-- Uses: matched_messages
SELECT
    replace(lower(feed), ' ', '') AS feed_channel,
    channel AS parsed_channel,
    CASE
        WHEN starts_with(line, '@') THEN 'tagged'
        WHEN channel = '' THEN 'empty_channel'
        ELSE 'other'
    END AS cause,
    count(*) AS messages,
    sum(len(emotes))::BIGINT AS hits
FROM matched_messages
WHERE feed_channel <> channel
GROUP BY ALL

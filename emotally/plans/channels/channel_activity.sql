-- Each channel's chat per hour.
-- Uses: matched_messages
SELECT
    channel,
    time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
    count(*) AS messages,
    count(DISTINCT sender) AS chatters,
    sum(len(tokens))::BIGINT AS tokens,
    sum(len(emotes))::BIGINT AS hits,
    count(*) FILTER (len(tokens) > 0 AND emotes = tokens) AS emote_only,
    if(sum(len(emotes)) > 0, list_entropy(flatten(list(emotes))), NULL) AS entropy
FROM matched_messages
GROUP BY ALL

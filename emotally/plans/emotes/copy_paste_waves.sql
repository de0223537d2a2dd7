-- Long texts that three or more senders wrote in one channel within a five-minute window.
-- Uses: matched_messages
SELECT
    channel, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, message,
    count(*) AS messages,
    count(DISTINCT sender) AS senders,
    min(ts) AS first_ts,
    sum(len(emotes))::BIGINT AS hits
FROM matched_messages
WHERE length(message) >= 20
GROUP BY ALL
HAVING senders >= 3

-- The forwarded lines' hits per channel and emote.
-- Uses: channel_emote_counts
SELECT *, (sum(count) OVER (PARTITION BY emote))::BIGINT AS emote_total FROM channel_emote_counts

-- The readers to revive.
-- Uses: dead_feeds
SELECT * FROM dead_feeds

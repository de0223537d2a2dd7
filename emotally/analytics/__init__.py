"""DataFrame transformations that report on emotes, channels, chatters and input data quality."""

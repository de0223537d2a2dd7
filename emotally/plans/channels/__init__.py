"""Channel metrics for chat activity, viewership and category."""

"""Emote counts, time series, rankings and usage patterns."""

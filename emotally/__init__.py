"""Emote analytics for live chat on Apache Spark."""

__version__ = "0.1.0"

"""Structured Streaming jobs. Each can be restarted without data loss or duplicates."""

"""Data sources: Parquet archives, landed chat logs and message brokers."""

"""Streaming jobs that run until all archived input is processed."""

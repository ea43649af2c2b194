"""Structured Streaming jobs: the forecast request worker and continuous fact ingestion."""

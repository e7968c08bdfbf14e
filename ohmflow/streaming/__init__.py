"""Structured Streaming jobs: file ingestion, point merges, live summaries, KK results."""

"""Structured Streaming jobs: feed ingestion, deduplication, candles and ingest health."""

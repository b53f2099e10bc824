"""Structured Streaming ingestion and incremental gold refresh."""

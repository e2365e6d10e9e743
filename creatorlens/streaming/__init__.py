"""Structured Streaming ingest of the raw drop."""

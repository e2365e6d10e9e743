"""Readers for the crawl drops, payload tables and stored tables."""

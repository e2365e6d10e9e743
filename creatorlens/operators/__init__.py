"""Reusable DataFrame operators: crawl-file selection, id resolution, top-k."""

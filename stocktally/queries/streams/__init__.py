"""Streaming queries, each run until it has processed all available data in its source table."""

"""Structured Streaming jobs that process count rows as they arrive."""

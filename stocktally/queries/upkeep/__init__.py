"""Maintenance queries that initialize, backfill and merge the stock tables."""

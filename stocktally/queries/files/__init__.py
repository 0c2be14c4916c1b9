"""Queries that load legacy exports and refresh a database table."""

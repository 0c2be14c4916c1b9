"""Audits of the count table and the master data."""

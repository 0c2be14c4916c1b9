"""Analyses of deliveries and counts."""

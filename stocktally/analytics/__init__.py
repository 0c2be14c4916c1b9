"""Read-only analyses of deliveries, counts and master data."""

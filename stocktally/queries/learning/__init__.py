"""Machine learning models, each applied to held-out data."""

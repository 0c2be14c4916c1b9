"""Models trained on historical counts to predict costs, products and quantities."""

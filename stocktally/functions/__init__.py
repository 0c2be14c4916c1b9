"""Column expressions for parsing text, numbers and dates. None of them raises on malformed input."""

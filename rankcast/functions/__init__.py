"""Column expressions and a few scalar helpers that require Python."""

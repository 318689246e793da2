"""Column expressions for parsing dirty data. None of them raises on malformed input."""

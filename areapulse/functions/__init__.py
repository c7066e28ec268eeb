"""Column expressions for parsing and formatting feed values."""

"""Column expressions for parsing and validating strings and numbers in downloaded trade data."""

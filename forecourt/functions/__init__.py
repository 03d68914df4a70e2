"""Column expressions for parsing source text: numbers, dates and missing values."""

"""Column expressions for parsing numbers, dates, names, markup and JSON from text."""

"""Column builders for dates, status words and names."""

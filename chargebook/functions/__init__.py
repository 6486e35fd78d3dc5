"""Column expressions for money, dates and text."""

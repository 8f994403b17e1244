"""Column expressions for money, text, dates and the normal distribution."""

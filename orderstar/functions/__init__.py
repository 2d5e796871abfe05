"""Column expressions: dates, money, business bands and calendar attributes."""

"""Column expressions: classification rules, exact arithmetic, dates and CSV field validation."""

"""Column expressions for dates, categorical encoding, field parsing and metrics."""

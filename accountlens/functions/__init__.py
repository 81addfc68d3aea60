"""Column expressions for date arithmetic, report formatting and business predicates."""

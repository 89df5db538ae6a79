"""Column expressions for CSV fields, order statistics and deterministic noise."""

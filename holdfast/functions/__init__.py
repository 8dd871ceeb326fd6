"""Column expressions for dates, arithmetic and cancellation request classification."""

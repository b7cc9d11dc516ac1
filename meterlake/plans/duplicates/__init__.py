"""Alternative deduplication rules for readings, and the impact of each."""

"""Table builders, build runs and reports."""

"""Reusable DataFrame operators: keys and merges, as-of joins, weighted aggregates, solvers."""

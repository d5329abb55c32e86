"""Reusable DataFrame operators: coercion, keyed merges, ranking and quality checks."""

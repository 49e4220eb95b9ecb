"""Reusable DataFrame operators: deduplication and version resolution,
cleaning, surrogate keys, size-checked joins, graph components and data
quality checks."""

"""Batch jobs over the conversion tables, with DuckDB statements that state their results."""

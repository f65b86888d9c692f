"""Helpers to check a query's result against SQL run by DuckDB."""

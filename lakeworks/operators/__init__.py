"""Reusable DataFrame operators: joins, rankings, keys, quality checks, windows."""

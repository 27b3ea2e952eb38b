"""Helpers to compare a Spark result with a SQL statement of the same query."""

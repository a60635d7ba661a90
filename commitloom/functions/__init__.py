"""Spark SQL expressions for row-level logic shared across jobs."""

"""Closebook: market price ingestion, analytics, data quality checks and streaming on PySpark."""

__version__ = "0.1.0"

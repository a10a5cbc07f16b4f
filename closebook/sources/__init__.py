"""Readers and writers for input datasets, warehouse tables, CSV files and message channels."""

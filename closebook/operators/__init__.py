"""Transformations from DataFrames (or panels of series) to DataFrames."""

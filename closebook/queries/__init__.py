"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

The dataset is never modified: queries that write output use a new scratch directory.
Each module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL for the tests.
"""

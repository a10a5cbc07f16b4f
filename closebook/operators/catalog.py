"""Lookups in the instrument catalog.

The catalog grows with the number of tickers, so these joins have no broadcast hint. Spark
broadcasts it while it is small enough, and otherwise shuffles and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def add_display_names(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each ticker's display ``name``, or null if it is not in the catalog."""
    return df.join(catalog.select("ticker", "name"), "ticker", "left")


def classify_assets(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each ticker's ``name`` and ``asset_type`` (``unknown`` if it is not in the catalog)."""
    lookup = catalog.select("ticker", F.col("type").alias("asset_type"), "name")
    return df.join(lookup, "ticker", "left").fillna({"asset_type": UNKNOWN})

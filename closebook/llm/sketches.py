"""Mergeable quantile sketches as tables of logarithmic buckets (DDSketch; Masson et al., 2019).

A sketch is the set of (``bucket``, ``count``) rows for one key. Sketches merge by summing their
counts, so quantiles are independent of partitioning and merge order. A sketch of values between
1e-10 and 1e10 has at most 2,400 rows, regardless of the number of values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch per key from non-negative values. Zero maps to the null bucket."""
    bucket = F.ceil(F.log(value) / math.log(GROWTH))
    return df.groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches grouped by ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each sketch's value count ``n`` and the named quantiles, within the relative error."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    value = F.coalesce(
        F.pow(F.lit(GROWTH), "bucket") * (1 - RELATIVE_ERROR), F.lit(0.0)
    )
    aggs = [
        F.min(F.when(F.col("share") >= q, value)).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        sketches.withColumn("share", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("n"), *aggs)
    )

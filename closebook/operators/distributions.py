"""Distribution summaries. All use partial aggregation, so skewed keys add no extra cost."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.columns import column, columns
from closebook.functions.numeric import bucket_number, finite

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8 percent in 8 KB.
SKETCH_LOG_REGISTERS = 14


def bucket_histogram(
    df: DataFrame,
    col_name: str,
    low: float,
    high: float,
    n_buckets: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count finite values per equal-width ``bucket``, plus underflow and overflow buckets."""
    bucket = bucket_number(col_name, low, high, n_buckets).alias("bucket")
    finite_df = df.where(finite(col_name).isNotNull())
    return finite_df.groupBy(*columns(by), bucket).agg(F.count("*").alias("n_records"))


def approx_quantiles(
    df: DataFrame,
    col_name: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the named quantiles of each group's finite values, counted in ``n_values``.

    Each estimate is an observed value whose rank is off by at most ``rank_error * n_values``.
    """
    estimates = F.percentile_approx(
        column(col_name), list(quantiles.values()), round(1 / rank_error)
    )
    return (
        df.where(finite(col_name).isNotNull())
        .groupBy(*columns(by))
        .agg(F.count("*").alias("n_values"), estimates.alias("_estimates"))
        .withColumns(
            {label: F.get("_estimates", index) for index, label in enumerate(quantiles)}
        )
        .drop("_estimates")
    )


def approx_cardinality(
    df: DataFrame,
    by: str,
    distinct_cols: Mapping[str, str],
    count_col: str = "n_records",
) -> DataFrame:
    """Return row counts and approximate distinct counts per group, plus a grand total row.

    ``distinct_cols`` maps each output column to its input column. The grand total row has a null
    key and merges the per-group sketches, so the table is scanned only once.
    """

    def build_sketch(name: str) -> Column:
        # Hash the values first, because the sketch would otherwise skip empty strings.
        hashed = F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        return F.hll_sketch_agg(hashed, SKETCH_LOG_REGISTERS)

    sketches = df.groupBy(column(by)).agg(
        F.count("*").alias(count_col),
        *(build_sketch(name).alias(alias) for alias, name in distinct_cols.items()),
    )
    return sketches.rollup(column(by)).agg(
        F.sum(count_col).alias(count_col),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(alias)).alias(alias)
            for alias in distinct_cols
        ),
    )

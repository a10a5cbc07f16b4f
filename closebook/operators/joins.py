"""Skew-tolerant joins that attach per-key values to rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.columns import column, columns
from closebook.runtime import prepare_for_reuse


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    bounded: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small enough. Otherwise both sides are shuffled and
    adaptive query execution splits skewed partitions. That requires a separate shuffle on each
    side, which the null-safe condition forces even for a table just aggregated on the join keys.

    ``bounded`` asserts that the lookup table does not grow with the data, and broadcasts it.
    With no join keys, its single row is attached as a scalar subquery.
    """
    if not keys:
        scalar_row = lookup_df.select(F.struct("*")).scalar()
        return (
            rows.withColumn("_found", scalar_row).select("*", "_found.*").drop("_found")
        )
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    lookup_df = lookup_df.withColumnsRenamed(aliases)
    conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(
        F.broadcast(lookup_df) if bounded else lookup_df, conditions, how
    ).drop(*aliases.values())


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task."""
    aggregated = rows.groupBy(*columns(keys)).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return lookup_join(rows, prepare_for_reuse(aggregated), keys)


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_asset_classes(dfs_by_class: Mapping[str, DataFrame]) -> DataFrame:
    """Union one DataFrame per asset class, recording the class in ``type``."""
    return stack(
        df.select(F.lit(name).alias("type"), "*") for name, df in dfs_by_class.items()
    )

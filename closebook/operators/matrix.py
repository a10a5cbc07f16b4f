"""Build a matrix per asset class, stored as arrays with one element per ticker."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from closebook.operators.joins import lookup_join
from closebook.operators.panel import Panel
from closebook.runtime import materialize, prepare_for_reuse
from closebook.schemas import SERIES_KEY

SEGMENT_WIDTH = 4096


class WideReturns(NamedTuple):
    """A returns ``matrix``, and ``labels`` mapping each 1-based array ``position`` to a ticker."""

    matrix: DataFrame
    labels: DataFrame


def assign_series_positions(df: DataFrame) -> DataFrame:
    """Assign each ticker a 1-based ``position`` within its asset class, in code point order."""
    series = prepare_for_reuse(df.select(*SERIES_KEY).distinct())
    return Panel.of(series, ["type"], ["ticker"]).numbered("position").rows


def assign_time_slots(df: DataFrame) -> DataFrame:
    """Assign each timestamp a 0-based ``slot`` within its asset class, in chronological order."""
    timestamps = materialize(df.select("type", "timestamp").distinct())
    numbered = Panel.of(timestamps, ["type"]).numbered("slot").rows
    return materialize(numbered.withColumn("slot", F.col("slot") - 1))


def returns_wide(returns: Panel, segment_width: int = SEGMENT_WIDTH) -> WideReturns:
    """Pivot to one ``returns`` array per asset class and timestamp, with null for missing values."""
    labels = materialize(assign_series_positions(returns.source))
    cells = lookup_join(returns.rows, labels, SERIES_KEY, "inner")
    pivoted = pivot_to_arrays(
        cells, labels, ["timestamp"], F.col("daily_return"), segment_width
    )
    return WideReturns(
        pivoted.toDF("type", "timestamp", "returns", "n_returns"), labels
    )


def pivot_to_arrays(
    cells: DataFrame,
    labels: DataFrame,
    row_key: Sequence[str],
    value: Column,
    segment_width: int = SEGMENT_WIDTH,
) -> DataFrame:
    """Pivot on ``position`` into a ``values`` array and non-null count per asset class and row key.

    Arrays are used because a regular pivot would create far too many columns. Each is sorted and
    padded in bounded segments that are concatenated only at the end. Duplicate cells raise an error.
    """
    group_cols = ["type", *row_key]
    value_type = cells.select(value).schema[0].dataType
    widths = labels.groupBy("type").agg(F.max("position").alias("width"))
    offset = F.col("position") - 1
    runs = F.col("runs")
    cell = F.struct(offset.alias("start"), F.array(value).alias("values"))
    segments = cells.groupBy(*group_cols, F.floor(offset / segment_width)).agg(
        F.sort_array(F.collect_list(cell)).alias("runs"), F.count(value).alias("n")
    )
    start = runs[0]["start"]
    segment = F.struct(
        start.alias("start"), _concat_runs(runs, start, value_type).alias("values")
    )
    matrix_rows = segments.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(segment)).alias("runs"),
        F.sum("n").alias("n_values"),
    )
    sentinel = F.struct(
        F.col("width").alias("start"),
        F.array().cast(ArrayType(value_type)).alias("values"),
    )
    return (
        lookup_join(matrix_rows, prepare_for_reuse(widths), ["type"])
        .withColumn("runs", F.array_append("runs", sentinel))
        .select(
            *group_cols,
            _concat_runs(runs, F.lit(0), value_type).alias("values"),
            "n_values",
        )
    )


def _concat_runs(runs: Column, start_offset: Column, value_type: DataType) -> Column:
    """Concatenate runs of ``values`` sorted by ``start``, padding gaps between them with nulls."""

    def pad_run(run: Column, index: Column) -> Column:
        previous = F.get(runs, index - 1)
        gap = run["start"] - F.coalesce(
            previous["start"] + F.size(previous["values"]), start_offset
        )
        padding = F.array_repeat(F.lit(None).cast(value_type), gap.cast("int"))
        duplicate_error = F.raise_error("A series has two rows for one timestamp.")
        return F.when(gap >= 0, F.concat(padding, run["values"])).otherwise(
            duplicate_error
        )

    return F.flatten(F.transform(runs, pad_run))

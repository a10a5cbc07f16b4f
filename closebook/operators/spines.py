"""Number and date spines, and gap-filled counts built on them."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.columns import column
from closebook.functions.temporal import floor_to_seconds, timestamp_literal
from closebook.operators.panel import Panel
from closebook.runtime import prepare_for_reuse

_FIXED_UNITS = {
    "second": timedelta(seconds=1),
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(weeks=1),
}
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Return a ``generated_number`` column from 1 to ``upper_bound``, inclusive."""
    if upper_bound < 0:
        raise ValueError("upper_bound must not be negative.")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def date_spine(
    spark: SparkSession, unit: str, start: datetime, end: datetime
) -> DataFrame:
    """Build a ``date_<unit>`` spine from ``start`` to the period containing ``end``, exclusive."""
    steps = generate_series(
        spark, _period_number(end, unit) - _period_number(start, unit)
    )
    timestamp = F.timestamp_add(
        unit, F.col("generated_number") - 1, timestamp_literal(start)
    )
    return steps.select(timestamp.alias(f"date_{unit}"))


def counts_per_minute(df: DataFrame, timestamp_col: str, count_col: str) -> DataFrame:
    """Count rows per ``date_minute``, zero-filling all minutes from the first day to the last."""
    minute = floor_to_seconds(timestamp_col, 60).alias("date_minute")
    counts = prepare_for_reuse(df.groupBy(minute).agg(F.count("*").alias(count_col)))
    day = F.col("date_minute").cast("date")
    first_day, last_day = counts.agg(F.min(day), F.max(day)).first()
    if first_day is None:
        return counts.limit(0)
    start = datetime.combine(first_day, time.min)
    end = datetime.combine(last_day, time.min) + timedelta(days=1)
    spine = date_spine(df.sparkSession, "minute", start, end)
    return spine.join(counts, "date_minute", "left").fillna({count_col: 0})


def count_groups_by_min_size(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Count groups with at least ``generated_number`` rows, from 1 to the largest group size."""
    group_sizes = df.groupBy(column(key)).agg(F.count("*").alias("generated_number"))
    histogram = prepare_for_reuse(
        group_sizes.groupBy("generated_number").agg(F.count("*").alias("_exactly"))
    )
    max_size = histogram.agg(F.max("generated_number")).first()[0] or 0
    spine = generate_series(df.sparkSession, max_size).join(
        histogram, "generated_number", "left"
    )
    descending = Panel.of(spine, [], [-F.col("generated_number")])
    return descending.running_sum(count_col, F.col("_exactly")).rows.drop("_exactly")


def _period_number(timestamp: datetime, unit: str) -> int:
    """Return the index of the calendar period containing ``timestamp``. Weeks start on Monday."""
    if unit in _FIXED_UNITS:
        return (timestamp - datetime.min) // _FIXED_UNITS[unit]
    if unit in _MONTHS_PER_UNIT:
        return (12 * timestamp.year + timestamp.month - 1) // _MONTHS_PER_UNIT[unit]
    raise ValueError(
        f"unit must be one of {[*_FIXED_UNITS, *_MONTHS_PER_UNIT]}, not {unit!r}."
    )

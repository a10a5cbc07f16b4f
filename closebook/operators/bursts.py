"""Sessionize message arrivals into bursts separated by inactivity gaps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.temporal import floor_to_seconds

SESSION_GAP_SECONDS = 15


def sessionize_arrivals(
    messages: DataFrame,
    by: Sequence[str] = ("topic",),
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Return ``first_arrival``, ``last_arrival`` and ``n_messages`` for each session.

    Only a gap longer than ``gap_seconds`` ends a session. No such gap fits inside a time bucket of
    that length, so messages are pre-aggregated to one interval per bucket. The remaining row count
    per topic depends on its duration rather than its message volume.
    """
    intervals = messages.groupBy(*by, floor_to_seconds("arrived_at", gap_seconds)).agg(
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count("*").alias("n_messages"),
    )
    return merge_intervals(intervals, by, gap_seconds)


def merge_intervals(
    intervals: DataFrame, by: Sequence[str], gap_seconds: int, *other_aggregates: Column
) -> DataFrame:
    """Merge arrival intervals that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy(*by).orderBy("first_arrival", "last_arrival")
    prev_max_end = F.max("last_arrival").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_arrival") > prev_max_end + timedelta(
        seconds=gap_seconds
    )
    return (
        intervals.withColumn("_breaks_silence", is_new_session)
        .withColumn("_burst", F.count_if("_breaks_silence").over(window))
        .groupBy(*by, "_burst")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("n_messages").alias("n_messages"),
            *other_aggregates,
        )
        .drop("_burst")
    )

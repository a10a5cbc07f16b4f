"""Compact the consumer's append-only ticks into a typed archive and reconcile row counts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.columns import evaluate_once
from closebook.functions.numeric import finite
from closebook.functions.temporal import parse_tick_time
from closebook.operators.joins import stack
from closebook.operators.reshape import deduplicate
from closebook.runtime import run_in_parallel
from closebook.sources.table import Table, partition_by_day, write_snapshot

_TICK_KEY = ("ticker", "tick_time")


class TickArchive(NamedTuple):
    ticks: Table
    quarantine: DataFrame
    manifest: DataFrame


def archive_ticks(
    ticks: DataFrame, path: str, stored_order: Sequence[str] = ("row_id",)
) -> TickArchive:
    """Overwrite the tick archive, quarantine table and daily manifest under ``path``.

    Ticks without a valid time, a ticker or a finite price are quarantined unchanged, with a
    ``reason``. Valid ticks are deduplicated on ticker and ``tick_time``, keeping the last one
    stored, then partitioned by day and sorted by ticker. Each table is fully overwritten, so the
    job is idempotent.
    """
    reason = (
        F.when(F.col("tick_time").isNull(), "bad_time")
        .when(F.ifnull("ticker", F.lit("")) == "", "no_ticker")
        .when(finite("price").isNull(), "no_price")
    )
    parsed = ticks.withColumn("tick_time", evaluate_once(parse_tick_time("timestamp")))
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in parsed.dtypes)
    archive = Table(
        ticks.sparkSession,
        path,
        "tick_archive",
        schema,
        _TICK_KEY,
        partition_by_day("tick_time"),
    )
    latest_ticks = deduplicate(
        parsed.where(reason.isNull()), _TICK_KEY, list(map(F.desc, stored_order))
    )
    invalid_ticks = parsed.where(reason.isNotNull()).select(
        *ticks.columns, reason.alias("reason")
    )
    _, quarantine = run_in_parallel(
        ticks.sparkSession,
        lambda: archive.overwrite(latest_ticks),
        lambda: write_snapshot(
            invalid_ticks.hint("rebalance"), f"{path}/quarantined_ticks"
        ),
    )
    manifest = _build_manifest(ticks, archive.read(), quarantine)
    return TickArchive(
        archive, quarantine, write_snapshot(manifest, f"{path}/tick_manifest")
    )


def _build_manifest(
    source: DataFrame, archived: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Summarize archived and quarantined rows per day. Other source rows count as superseded."""

    def count_by_day(df: DataFrame, count_col: str) -> DataFrame:
        day = parse_tick_time("timestamp").cast("date").alias("tick_date")
        return df.groupBy(day).agg(F.count("*").alias(count_col))

    archive_stats = archived.groupBy(
        F.col("tick_time").cast("date").alias("tick_date")
    ).agg(
        F.count("*").alias("n_archived"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.min("tick_time").alias("first_tick"),
        F.max("tick_time").alias("last_tick"),
    )
    n_rows, n_archived, n_quarantined, n_tickers = (
        F.zeroifnull(F.sum(name))
        for name in ("n_rows", "n_archived", "n_quarantined", "n_tickers")
    )
    daily_stats = stack(
        [
            count_by_day(source, "n_rows"),
            archive_stats,
            count_by_day(quarantined, "n_quarantined"),
        ]
    )
    return daily_stats.groupBy("tick_date").agg(
        n_archived.alias("n_archived"),
        (n_rows - n_archived - n_quarantined).alias("n_superseded"),
        n_quarantined.alias("n_quarantined"),
        n_tickers.alias("n_tickers"),
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
    )

"""Emit one signal per burst of messages, once its topic becomes idle."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.temporal import timestamp_literal
from closebook.operators.bursts import (
    SESSION_GAP_SECONDS,
    sessionize_arrivals,
    merge_intervals,
)
from closebook.operators.joins import stack
from closebook.runtime import cached
from closebook.sources.table import Table, partition_by_day
from closebook.streaming.runner import RunMode, run_batches

_BURSTS_SCHEMA = (
    "topic string, first_arrival timestamp_ntz, last_arrival timestamp_ntz, n_messages bigint, "
    "quiet_at timestamp_ntz"
)


def signal_quiet_periods(
    messages: DataFrame,
    path: str,
    mode: RunMode | None = None,
    quiet_seconds: int = SESSION_GAP_SECONDS,
) -> Table:
    """Maintain a table with one row per burst, where ``quiet_at`` is null until the burst closes.

    A burst closes when any topic receives a message after the burst's session gap has elapsed, or
    when the whole stream goes idle. The table is the job's only state, so there is no watermark: a
    late message is merged into its burst, or bridges the two adjacent bursts. The table is
    partitioned by burst end date. Each batch sorts only the bursts it can affect and writes only
    those that changed.
    """
    key = ("topic", "last_arrival")
    partitioning = partition_by_day("last_arrival")
    table = Table(
        messages.sparkSession, path, "quiet_periods", _BURSTS_SCHEMA, key, partitioning
    )
    gap = timedelta(seconds=quiet_seconds)
    quiet_at = F.col("last_arrival") + gap
    is_open = F.col("quiet_at").isNull()

    def read_recent_bursts(since: date = date.max) -> DataFrame:
        """Read the bursts from ``since`` onward, plus any that may still be open."""
        latest_date = date.fromisoformat(max(table.partitions(), default=str(date.max)))
        return table.read(min(since, latest_date - timedelta(days=gap.days + 1)))

    def on_batch(batch: DataFrame, batch_id: str) -> None:
        with cached(sessionize_arrivals(batch, ["topic"], quiet_seconds)) as incoming:
            batch_start, batch_end = incoming.agg(
                F.min("first_arrival"), F.max("last_arrival")
            ).first()
            if batch_start is None or table.last_batch == batch_id:
                return
            stored = read_recent_bursts((batch_start - gap).date())
            starts_in_range = F.col("first_arrival") <= timestamp_literal(
                batch_end + gap
            )
            is_within_gap = starts_in_range & (
                quiet_at >= timestamp_literal(batch_start)
            )
            affected = stored.where(is_within_gap | is_open)

            max_quiet_at = F.max("quiet_at").alias("quiet_at")
            bursts = merge_intervals(
                stack([affected, incoming]), ["topic"], quiet_seconds, max_quiet_at
            )
            latest_arrival = F.greatest(
                stored.agg(F.max("last_arrival")).scalar(), timestamp_literal(batch_end)
            )
            is_closed = (quiet_at < latest_arrival) | (quiet_at == F.col("quiet_at"))
            bursts = bursts.withColumn("quiet_at", F.when(is_closed, quiet_at))
            table.upsert(
                _get_changed_rows(table, affected, bursts), F.col("is_gone"), batch_id
            )

    def close_open_bursts() -> None:
        table.upsert(
            read_recent_bursts().where(is_open).withColumn("quiet_at", quiet_at)
        )

    run_batches(
        messages,
        table.checkpoint,
        on_batch,
        mode,
        on_silence=close_open_bursts,
        quiet_seconds=quiet_seconds,
    )
    return table


def _get_changed_rows(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return inserted, updated and deleted rows, with deletes flagged by ``is_gone``."""
    old, new = (
        df.select(*table.key, F.struct(*table.columns).alias(side))
        for side, df in (("old", before), ("new", after))
    )
    changed = old.join(new, list(table.key), "full").where(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    is_deleted = F.col("new").isNull().alias("is_gone")
    return changed.select(F.inline(F.array(F.coalesce("new", "old"))), is_deleted)

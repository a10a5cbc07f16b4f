"""Streaming jobs that load downloaded quotes and ticks into the warehouse price tables."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from closebook.operators.bursts import SESSION_GAP_SECONDS, sessionize_arrivals
from closebook.operators.messages import decode_valid_ticks
from closebook.operators.quotes import get_accepted_quotes, first_quotes
from closebook.plans.load import to_price_rows
from closebook.plans.refresh import refresh_warehouse
from closebook.runtime import cached, ensure_min_partitions
from closebook.schemas import ASSET_CLASSES, PRICE_KEY
from closebook.sources.files import StoragePath
from closebook.sources.warehouse import Warehouse, filter_by_asset_class
from closebook.streaming.runner import RunMode, run_batches

QUOTE_STREAM = "quote_stream"
TICK_STREAM = "tick_stream"


def load_landed_quotes(
    index_quotes: DataFrame,
    commodity_quotes: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    mode: RunMode | None = None,
) -> None:
    """Load index and commodity quote streams, deduplicated to one price per series and day.

    The earliest download takes precedence, even if it arrives out of order.
    """

    def process_batch(quotes: DataFrame, batch_id: str) -> None:
        _upsert_prices(warehouse, to_price_rows(first_quotes(quotes), QUOTE_STREAM))

    warehouse.create()
    quotes = get_accepted_quotes(index_quotes, commodity_quotes, catalog)
    run_batches(
        quotes, f"{warehouse.path}/_checkpoints/{QUOTE_STREAM}", process_batch, mode
    )


def refresh_on_quiet(
    messages: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    mode: RunMode | None = None,
    quiet_seconds: int = SESSION_GAP_SECONDS,
) -> int:
    """Load ticks into the price tables and refresh the warehouse after each inactivity gap.

    Gaps are detected from arrival timestamps or wall-clock idle time. Multiple gaps in one batch
    trigger a single refresh. The first run refreshes once even without messages; after that, only
    new messages trigger a refresh. Returns the number of refreshes.
    """
    warehouse.create()
    checkpoint = f"{warehouse.path}/_checkpoints/{TICK_STREAM}"
    job = _DebouncedRefresh(
        warehouse, catalog, f"{checkpoint}_progress.json", quiet_seconds
    )
    run_batches(
        messages,
        checkpoint,
        job.on_batch,
        mode,
        on_silence=job.refresh_if_due,
        quiet_seconds=quiet_seconds,
    )
    return job.n_refreshes


@dataclass
class _RefreshProgress:
    """The last non-empty batch, the last refreshed batch and the latest arrival time."""

    received_batch: str = "start"
    refreshed_batch: str | None = None
    last_arrival: str | None = None


class _DebouncedRefresh:
    """Loads tick batches and debounces warehouse refreshes.

    Progress is saved before each batch commits, so a pending refresh survives a restart.
    """

    def __init__(
        self, warehouse: Warehouse, catalog: DataFrame, path: str, quiet_seconds: int
    ):
        self._warehouse = warehouse
        self._catalog = catalog
        self._quiet_seconds = quiet_seconds
        self._file = StoragePath(warehouse.spark, path)
        # An interrupted write can leave the file empty. Resetting adds one refresh but misses none.
        self._progress = _RefreshProgress(**json.loads(self._file.read_text() or "{}"))
        self.n_refreshes = 0

    def on_batch(self, messages: DataFrame, batch_id: str) -> None:
        if batch_id == self._progress.refreshed_batch:
            return
        daily_stats = self._arrivals_per_day(messages)
        if not daily_stats:
            return
        _upsert_prices(
            self._warehouse,
            _get_earliest_tick_prices(ensure_min_partitions(messages), self._catalog),
        )

        has_gap = False
        prev_arrival = self._progress.last_arrival
        latest_arrival = (
            datetime.fromisoformat(prev_arrival)
            if prev_arrival
            else daily_stats[0].first_arrival
        )
        for stats in daily_stats:
            gap_seconds = (stats.first_arrival - latest_arrival).total_seconds()
            has_gap |= stats.n_bursts > 1 or gap_seconds > self._quiet_seconds
            latest_arrival = max(latest_arrival, stats.last_arrival)
        # A gap before a replayed batch can no longer be detected, so always refresh on replay.
        is_replay = batch_id == self._progress.received_batch
        self._progress.received_batch, self._progress.last_arrival = (
            batch_id,
            latest_arrival.isoformat(),
        )
        self._save()
        if has_gap or is_replay:
            self.refresh_if_due()

    def refresh_if_due(self) -> None:
        if self._progress.received_batch != self._progress.refreshed_batch:
            refresh_warehouse(self._warehouse)
            self.n_refreshes += 1
            self._progress.refreshed_batch = self._progress.received_batch
            self._progress.last_arrival = None
            self._save()

    def _arrivals_per_day(self, messages: DataFrame) -> list[Row]:
        """Return a batch's daily arrival statistics across all topics, sorted by day."""
        with_day = messages.withColumn("day", F.col("arrived_at").cast("date"))
        sessions_by_day = sessionize_arrivals(
            with_day, ["day"], self._quiet_seconds
        ).groupBy("day")
        daily_stats = sessions_by_day.agg(
            F.count("*").alias("n_bursts"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        return sorted(daily_stats.collect())

    def _save(self) -> None:
        self._file.write_text(json.dumps(asdict(self._progress)))


def _get_earliest_tick_prices(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the earliest tick's price row per series and timestamp, for known asset classes."""
    return (
        decode_valid_ticks(messages, "type")
        .where(F.col("type").isin(*ASSET_CLASSES))
        .groupBy(*PRICE_KEY)
        .agg(
            F.min("msg_id").alias("source_id"),
            F.min_by("price", "msg_id").alias("price"),
        )
        .join(catalog.select("ticker", "name", "country"), "ticker", "left")
        .withColumn("loaded_by", F.lit(TICK_STREAM))
    )


def _upsert_prices(warehouse: Warehouse, prices: DataFrame) -> None:
    """Upsert a stream's prices so that the result is independent of batch order.

    Rows from other loaders are never replaced. Within a stream, the lowest ``source_id`` is kept.
    """
    has_precedence = F.struct("source_id", "price") < F.struct(
        "stored.source_id", "stored.price"
    )
    should_update = (F.col("stored.loaded_by") == F.col("loaded_by")) & has_precedence
    with cached(prices):
        warehouse.for_each_class(
            lambda name: warehouse.prices(name).offer(
                filter_by_asset_class(prices, name), should_update
            )
        )

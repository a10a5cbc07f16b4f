"""Load landed quotes into the warehouse's price tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.numeric import finite
from closebook.functions.temporal import timestamp_literal
from closebook.operators.joins import stack
from closebook.operators.quotes import first_quotes, get_latest_quotes
from closebook.plans.publish import publish_raw_prices
from closebook.runtime import cached, materialize
from closebook.schemas import ASSET_CLASSES, PRICE_KEY
from closebook.sources.channels import Channel
from closebook.sources.warehouse import Warehouse, filter_by_asset_class

logger = logging.getLogger(__name__)

DAILY_LOOKBACK_DAYS = 3
BACKFILL_LOOKBACK_DAYS = 90

# Returns the accepted quotes on or after a given date, e.g. Dataset.landed_quotes.
Fetch = Callable[[date], DataFrame]


@dataclass(frozen=True)
class LoadResult:
    """Summary of a load. Inserted rows have its ``load_id`` in their ``loaded_by`` column."""

    load_id: str
    n_fetched: dict[str, int]
    was_published: bool


def load_prices(
    warehouse: Warehouse,
    fetch: Fetch,
    as_of: date,
    backfill: bool = False,
    channel: Channel | None = None,
) -> LoadResult:
    """Insert missing closes within the lookback window. Existing rows are never updated.

    The window is the 3 calendar days ending on ``as_of``, or 90 if the table is empty or
    ``backfill`` is set. Every quote in the window is then published, even if already stored; an
    unavailable channel does not fail the load. Reruns, including after an interruption, insert
    only the rows that are still missing.
    """
    load_id = new_load_id("load")
    end = as_of + timedelta(days=1)

    def get_start_date(asset_class: str) -> date:
        needs_backfill = backfill or warehouse.prices(asset_class).read().isEmpty()
        return end - timedelta(
            days=BACKFILL_LOOKBACK_DAYS if needs_backfill else DAILY_LOOKBACK_DAYS
        )

    start_dates = warehouse.for_each_class(get_start_date)
    quotes = stack(
        filter_by_asset_class(fetch(start), name) for name, start in start_dates.items()
    )
    with cached(quotes.where(F.col("timestamp") < timestamp_literal(end))) as fetched:
        counts = dict(fetched.groupBy("type").count().collect())
        n_fetched = {
            warehouse.prices(name).name: counts.get(name, 0) for name in ASSET_CLASSES
        }
        logger.info("Fetched rows per table: %s", n_fetched)

        def insert_missing_prices(asset_class: str) -> None:
            incoming = to_price_rows(
                first_quotes(filter_by_asset_class(fetched, asset_class)), load_id
            )
            table = warehouse.prices(asset_class)
            start = start_dates[asset_class]
            in_window = F.col("timestamp").between(
                timestamp_literal(start), timestamp_literal(end)
            )
            table.insert_absent(
                incoming, table.read(since=start.replace(day=1)).where(in_window)
            )

        warehouse.for_each_class(insert_missing_prices)
        was_published = (
            channel is not None and publish_raw_prices(fetched, channel).was_sent
        )
    return LoadResult(load_id, n_fetched, was_published)


def apply_price_revisions(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Upsert the most recently downloaded close for each day and return the changes.

    An ``insert`` adds a missing day. An ``update`` changes only the price, if it differs or was not
    finite. Only changed rows are written, and the operation is idempotent.
    """
    latest_prices = materialize(
        to_price_rows(get_latest_quotes(quotes), new_load_id("revision"))
    )

    def upsert_changes(asset_class: str) -> DataFrame:
        table = warehouse.prices(asset_class)
        incoming = filter_by_asset_class(latest_prices, asset_class)
        changes = materialize(_detect_changes(incoming, table.matching(incoming)))
        table.upsert(changes)
        return changes.select(*PRICE_KEY, "action", "old_price", "price")

    return stack(warehouse.for_each_class(upsert_changes).values())


def to_price_rows(quotes: DataFrame, loaded_by: str) -> DataFrame:
    """Convert quotes to price rows by adding lineage columns for the load and source download."""
    return quotes.withColumns(
        {"loaded_by": F.lit(loaded_by), "source_id": F.col("fetch_id")}
    )


def new_load_id(prefix: str) -> str:
    return f"{prefix}-{uuid4().hex}"


def _detect_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming rows that are new or differ in price. Updates keep their existing labels."""
    label_cols = [name for name in ("name", "country") if name in existing.columns]
    existing_prices = existing.select(
        "ticker", "timestamp", F.struct("price", *label_cols).alias("stored")
    )
    is_new = F.col("stored").isNull()
    old = F.col("stored")
    return (
        incoming.join(existing_prices, ["ticker", "timestamp"], "left")
        .where(~old["price"].eqNullSafe(F.col("price")))
        .withColumns(
            {
                "action": F.when(is_new, "insert").otherwise("update"),
                "old_price": finite(old["price"]),
                **{
                    name: F.when(is_new, F.col(name)).otherwise(old[name])
                    for name in label_cols
                },
            }
        )
        .drop("stored")
    )

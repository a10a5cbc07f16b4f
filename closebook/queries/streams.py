"""Queries that run each streaming job over the full dataset and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.queries.inputs import create_empty_warehouse, create_seeded_warehouse
from closebook.runtime import create_scratch_dir
from closebook.schemas import PRICE_KEY
from closebook.sources.dataset import Dataset
from closebook.streaming import loading, tick_views
from closebook.streaming.consumer import TickStore, consume_ticks
from closebook.streaming.quiet import signal_quiet_periods


def consume_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every message that is a JSON object to the tick store and return all stored ticks."""
    dataset = Dataset(spark, data_dir)
    store = TickStore(spark, create_scratch_dir(spark, "ticks"))
    store.import_ticks(dataset.table("raw_prices"))
    consume_ticks(dataset.stream("tick_messages"), store)
    return store.ticks()


def refresh_on_quiet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks into the price tables and return refreshed metrics once the feed is idle."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(dataset)
    catalog = dataset.table("instruments")
    loading.refresh_on_quiet(dataset.stream("tick_messages"), catalog, warehouse)
    metric_columns = ("daily_return", "rolling_avg_mo", "rolling_volatility_mo")
    return warehouse.stored_metrics().select(*PRICE_KEY, *metric_columns)


def quiet_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one signal per message burst, marking when its topic had been idle for 15 seconds."""
    messages = Dataset(spark, data_dir).stream("tick_messages")
    return signal_quiet_periods(messages, create_scratch_dir(spark, "signals")).read()


def stream_landed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quote downloads into an empty warehouse and return the stored prices."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_empty_warehouse(dataset)
    indices = dataset.stream("index_quotes")
    commodities = dataset.stream("commodity_quotes")
    loading.load_landed_quotes(
        indices, commodities, dataset.table("instruments"), warehouse
    )
    fetch_id = F.col("source_id").alias("fetch_id")
    return warehouse.stored_prices().select(
        *PRICE_KEY, "name", "country", "price", fetch_id
    )


def stream_unique_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by ticker and timestamp, keeping the first message."""
    messages = Dataset(spark, data_dir).stream("tick_messages")
    return tick_views.keep_unique_ticks(
        messages, create_scratch_dir(spark, "ticks")
    ).read()


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price, peak price and drawdown for each ticker in the stream."""
    messages = Dataset(spark, data_dir).stream("tick_messages")
    return tick_views.keep_latest_prices(
        messages, create_scratch_dir(spark, "board")
    ).read()


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OHLC bars for each ticker, including late-arriving ticks."""
    messages = Dataset(spark, data_dir).stream("tick_messages")
    bars = tick_views.keep_daily_bars(messages, create_scratch_dir(spark, "bars"))
    return bars.read().select(*tick_views.BAR_COLUMNS)


def stream_return_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose return has an absolute z-score above 3.

    The baseline is the recent stored returns of the same series.
    """
    dataset = Dataset(spark, data_dir)
    return tick_views.raise_return_alerts(
        dataset.stream("tick_messages"),
        dataset.stored_prices(),
        create_scratch_dir(spark, "alerts"),
    )

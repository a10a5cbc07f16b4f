"""Queries that apply general-purpose table operators to the dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.numeric import finite, trend_label
from closebook.functions.temporal import floor_to_seconds
from closebook.operators import distributions, enrich, reshape, spines
from closebook.operators.catalog import classify_assets
from closebook.sources.dataset import Dataset

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def scan_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per-ticker coverage in each daily price table matching a name pattern."""
    tables = Dataset(spark, data_dir).tables_like("RAW%PRICES", exclude="raw_prices")
    prices = reshape.union_tables(tables, source_column="source_table")
    return prices.groupBy("source_table", "ticker").agg(
        F.count("*").alias("n_rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_distinct("country").alias("n_countries"),
    )


def union_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the index, commodity and tick tables, with timestamps as second-precision strings."""
    dataset = Dataset(spark, data_dir)
    truncated_timestamp = floor_to_seconds("timestamp", 1)
    tables = {
        name: dataset.table(name).withColumn("timestamp", truncated_timestamp)
        for name in ("raw_index_prices", "raw_commodity_prices")
    }
    tables["raw_prices"] = dataset.table("raw_prices")
    return reshape.union_tables(
        tables, exclude=["ROW_ID"], types={"timestamp": "string"}
    )


def build_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per minute over the log's date range, filling empty minutes with zero."""
    messages = Dataset(spark, data_dir).table("tick_messages")
    return spines.counts_per_minute(messages, "arrived_at", "n_messages")


def generate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each possible window size, count the tickers with at least that many ticks."""
    ticks = (
        Dataset(spark, data_dir).table("raw_prices").where(F.col("ticker").isNotNull())
    )
    return spines.count_groups_by_min_size(ticks, "ticker", "n_tickers")


def conditional_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each ticker's up, down and flat tick counts into columns."""
    ticks = Dataset(spark, data_dir).table("raw_prices")
    trend = trend_label("daily_return")
    return reshape.conditional_pivot(
        ticks, ["ticker"], trend, ["up", "down", "flat"], prefix="n_"
    )


def unpivot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the OHLCV columns of the commodity quotes into one row per measure."""
    quotes = Dataset(spark, data_dir).table("commodity_quotes")
    return reshape.unpivot_columns(
        quotes, keep=["ticker", "quote_time"], remove=["fetch_id"], cast_to="double"
    )


def select_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the excluded commodity quote columns and prefix the rest with ``feed_``."""
    quotes = Dataset(spark, data_dir).table("commodity_quotes")
    return reshape.select_except(
        quotes, ["FETCH_ID", "Volume", "adjusted"], prefix="feed_"
    )


def classify_and_name_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored tick's catalog asset class and display name, plus its reported type."""
    dataset = Dataset(spark, data_dir)
    ticks = classify_assets(dataset.table("raw_prices"), dataset.table("instruments"))
    return ticks.select(
        "row_id", "ticker", "asset_type", "name", F.col("type").alias("sent_type")
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ticks with empty strings replaced by null."""
    return reshape.empty_strings_to_null(Dataset(spark, data_dir).table("raw_prices"))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last stored tick per ticker and timestamp so that corrections take precedence."""
    ticks = Dataset(spark, data_dir).table("raw_prices")
    return reshape.deduplicate(ticks, ["ticker", "timestamp"], [F.desc("row_id")])


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent message keys."""
    return Dataset(spark, data_dir).top_values("tick_messages", "msg_key", limit=100)


def add_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a deterministic hash of type, ticker and timestamp to each stored tick."""
    ticks = Dataset(spark, data_dir).table("raw_prices")
    keys = ["type", "ticker", "timestamp"]
    return enrich.add_surrogate_key(ticks.select("row_id", *keys), keys)


def add_safe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a total, range and ratio to each commodity quote, handling null and non-finite values."""
    open_price, high, low, close = map(finite, ("open", "high", "low", "close"))
    enriched = enrich.add_safe_measures(
        Dataset(spark, data_dir).table("commodity_quotes"),
        totals={"price_total": [open_price, high, low, close]},
        differences={"day_range": [high, low]},
        ratios={"close_to_open": [close, open_price]},
    )
    return enriched.drop("open", "high", "low", "close", "volume")


def bucket_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin reported tick returns per asset type into 32 buckets, plus underflow and overflow."""
    ticks = Dataset(spark, data_dir).table("raw_prices")
    return distributions.bucket_histogram(
        ticks, "daily_return", -0.125, 0.125, 32, by=["type"]
    )


def add_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the collector-to-exchange distance for each download, in miles and kilometres."""
    dataset = Dataset(spark, data_dir)
    downloads = dataset.table("fetch_log").join(
        dataset.table("exchanges"), "exchange_id", "left"
    )
    enriched = enrich.add_distance(
        downloads,
        ("collector_lat", "collector_lon"),
        ("lat", "lon"),
        units=["mi", "km"],
    )
    return enriched.select("fetch_id", "exchange_id", "distance_mi", "distance_km")


def enrich_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each download URL into its host, path, and ``range`` and ``interval`` parameters."""
    urls = Dataset(spark, data_dir).table("fetch_log").select("fetch_id", "url")
    return enrich.enrich_urls(urls, "url", parameters=["range", "interval"]).drop("url")


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each ticker's reported returns."""
    ticks = (
        Dataset(spark, data_dir).table("raw_prices").where(F.col("ticker").isNotNull())
    )
    quantiles = distributions.approx_quantiles(
        ticks, "daily_return", RETURN_QUANTILES, ["ticker"]
    )
    return quantiles.withColumnRenamed("n_values", "n_returns")


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct message keys and payloads, per day and overall."""
    messages = Dataset(spark, data_dir).table("tick_messages")
    dated_messages = messages.withColumn(
        "arrival_date", F.col("arrived_at").cast("date")
    )
    columns = {"approx_keys": "msg_key", "approx_payloads": "msg_value"}
    return distributions.approx_cardinality(
        dated_messages, "arrival_date", columns, "n_messages"
    )

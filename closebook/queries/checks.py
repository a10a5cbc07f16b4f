"""Data quality checks and reconciliations for the dataset. Each query returns its violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.numeric import finite
from closebook.functions.temporal import truncate_to_month, parse_quote_time
from closebook.operators import quality, reconcile
from closebook.operators.catalog import UNKNOWN
from closebook.operators.returns import MAX_PLAUSIBLE_RETURN
from closebook.plans.checks import write_check_outcome
from closebook.queries.inputs import AS_OF_TIME
from closebook.runtime import create_scratch_dir
from closebook.schemas import ASSET_CLASSES, INDEX, PRICE_KEY, SERIES_KEY
from closebook.sources.dataset import Dataset

FORBIDDEN_TYPES = ("unknown", "test", "bond", "demo")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing ticker, timestamp or return value in the stored ticks."""
    ticks = Dataset(spark, data_dir).table("raw_prices")
    violations = quality.not_null(ticks, "ticker", "timestamp", "daily_return")
    return violations.select("row_id", "column_name")


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored ticks whose reported return exceeds 50 percent in absolute value."""
    ticks = Dataset(spark, data_dir).table("raw_prices")
    return quality.accepted_range(
        ticks, "daily_return", low=-MAX_PLAUSIBLE_RETURN, high=MAX_PLAUSIBLE_RETURN
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return asset types in the stored ticks that are not on the accepted list, with row counts."""
    ticks = Dataset(spark, data_dir).table("raw_prices")
    return quality.accepted_values(ticks, "type", [*ASSET_CLASSES, UNKNOWN])


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forbidden asset types found in the stored ticks."""
    ticks = Dataset(spark, data_dir).table("raw_prices")
    return quality.find_forbidden_values(ticks, "type", FORBIDDEN_TYPES)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate payloads in the message log, such as resent messages."""
    return quality.unique(Dataset(spark, data_dir).table("tick_messages"), "msg_value")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (instrument, day) keys in the price history."""
    return quality.find_duplicate_keys(
        Dataset(spark, data_dir).table("price_history"), PRICE_KEY
    )


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commodity quotes whose close is not between the day's low and high."""
    quotes = Dataset(spark, data_dir).table("commodity_quotes")
    prices = quotes.select("fetch_id", "ticker", "quote_time", "low", "close", "high")
    return quality.find_rule_violations(prices, "low <= close AND close <= high")


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers whose stored ticks are all missing a price."""
    return quality.find_all_null_groups(
        Dataset(spark, data_dir).table("raw_prices"), "price", ["ticker"]
    )


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instruments whose stored price is constant, indicating a frozen feed."""
    return quality.find_constant_groups(
        Dataset(spark, data_dir).stored_prices(), "price", SERIES_KEY
    )


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of stored prices whose instrument name is empty or only spaces."""
    prices = Dataset(spark, data_dir).stored_prices()
    return quality.find_empty_strings(prices, "name").select(*PRICE_KEY)


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers for which fewer than 95 percent of ticks have a price."""
    ticks = Dataset(spark, data_dir).table("raw_prices")
    return quality.not_null_proportion(ticks, "price", at_least=0.95, by=["ticker"])


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of stored index prices whose ticker is not an index in the catalog."""
    dataset = Dataset(spark, data_dir)
    valid_prices = dataset.table("raw_index_prices").where(finite("price").isNotNull())
    indices = dataset.table("instruments").where(F.col("type") == INDEX)
    return quality.find_orphan_rows(valid_prices, "ticker", indices, "ticker").select(
        "ticker", "timestamp"
    )


def check_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that follow an offset gap or repeat an offset within their partition."""
    messages = Dataset(spark, data_dir).table("tick_messages")
    partition_cols = ["topic", "msg_partition"]
    violations = quality.find_sequence_violations(
        messages, "msg_offset", by=partition_cols, tiebreak=["msg_id"]
    )
    previous_offset = F.col("previous_value").alias("previous_offset")
    return violations.select("msg_id", *partition_cols, "msg_offset", previous_offset)


def check_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downloads with open-ended, inverted, empty or overlapping intervals per collector."""
    fetch_log = Dataset(spark, data_dir).table("fetch_log")
    runs = fetch_log.select("fetch_id", "collector", "started_at", "finished_at")
    violations = quality.find_range_violations(
        runs, "started_at", "finished_at", by=["collector"], tiebreak=["fetch_id"]
    )
    return violations.withColumnRenamed("next_start", "next_started_at")


def check_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instruments whose latest stored price is more than three days old."""
    prices = Dataset(spark, data_dir).stored_prices()
    return quality.find_stale_groups(
        prices, "timestamp", AS_OF_TIME, max_age=3, unit="day", by=SERIES_KEY
    )


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (commodity, month) groups where stored price and downloaded day counts differ."""
    dataset = Dataset(spark, data_dir)
    month = truncate_to_month("timestamp")
    stored = dataset.table("raw_commodity_prices").withColumn("month", month)
    downloaded_keys = (
        _read_downloaded_closes(dataset)
        .select("ticker", "timestamp")
        .dropna()
        .distinct()
    )
    downloaded = downloaded_keys.withColumn("month", month)
    violations = reconcile.equal_rowcount(stored, downloaded, by=["ticker", "month"])
    return _report_failures("equal_rowcount", violations, weight="diff_count")


def check_fewer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers that do not have fewer daily index prices than stored ticks."""
    dataset = Dataset(spark, data_dir)
    closes = dataset.table("raw_index_prices")
    ticks = dataset.table("raw_prices")
    violations = reconcile.fewer_rows(closes, ticks, by=["ticker"])
    return _report_failures("fewer_rows", violations, weight="row_count_delta")


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric difference of stored and downloaded commodity closes, to 2 decimals."""
    dataset = Dataset(spark, data_dir)
    stored = dataset.table("raw_commodity_prices").withColumn("price", finite("price"))
    compare_cols = ["timestamp", "ticker", "price"]
    return reconcile.table_diff(
        stored, _read_downloaded_closes(dataset), compare_cols, places=2
    )


def frequency_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display names whose counts differ between the stored series and the catalog."""
    dataset = Dataset(spark, data_dir)
    named_series = dataset.stored_prices().select(*SERIES_KEY, "name").distinct()
    return reconcile.frequency_diff(named_series, "name", dataset.table("instruments"))


def _read_downloaded_closes(dataset: Dataset) -> DataFrame:
    return dataset.table("commodity_quotes").select(
        parse_quote_time("quote_time").alias("timestamp"),
        "ticker",
        finite("close").alias("price"),
    )


def _report_failures(name: str, violations: DataFrame, weight: str) -> DataFrame:
    """Write and return the violations, logging the sum of ``weight`` as the failure count."""
    path = f"{create_scratch_dir(violations.sparkSession, 'check')}/{name}"
    return write_check_outcome(name, violations, path, weight).rows

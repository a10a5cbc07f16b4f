"""Price ingestion and publishing: landed quotes, price files, loads and outbound messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators import quotes
from closebook.plans import archive, load, publish, versions
from closebook.queries.inputs import AS_OF_DATE, create_seeded_warehouse
from closebook.runtime import create_scratch_dir, ensure_min_partitions
from closebook.schemas import PRICE_KEY
from closebook.sources.channels import FolderChannel
from closebook.sources.csv_files import parse_price_lines
from closebook.sources.dataset import Dataset


def ingest_index_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide index downloads into price rows, with a reason for each rejected row."""
    data = Dataset(spark, data_dir)
    rows = quotes.ingest_index_quotes(
        data.table("index_quotes"), data.table("instruments")
    )
    return rows.select(
        "fetch_id", "timestamp", "country", "name", "ticker", "price", "status"
    )


def ingest_commodity_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the commodity downloads into price rows, with a reason for each rejected row."""
    data = Dataset(spark, data_dir)
    rows = quotes.ingest_commodity_quotes(
        data.table("commodity_quotes"), data.table("instruments")
    )
    return rows.select("fetch_id", "timestamp", "name", "ticker", "price", "status")


def scan_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the desk's CSV price files into one typed table, flagging malformed lines."""
    return parse_price_lines(
        ensure_min_partitions(Dataset(spark, data_dir).table("price_file_lines"))
    )


def load_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekday load and return both price tables, flagging inserted rows with ``is_new``."""
    return _prices_after_load(Dataset(spark, data_dir), backfill=False)


def backfill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing prices for the last 90 days and return the inserted rows."""
    prices = _prices_after_load(Dataset(spark, data_dir), backfill=True)
    return prices.where("is_new").drop("is_new")


def apply_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest downloads into the price tables and return the inserts and updates."""
    data = Dataset(spark, data_dir)
    return load.apply_price_revisions(
        create_seeded_warehouse(data), data.landed_quotes()
    )


def snapshot_quote_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each downloaded close with its validity interval (SCD Type 2)."""
    data = Dataset(spark, data_dir)
    history_table = versions.version_history_table(
        spark, create_scratch_dir(spark, "versions")
    )
    versions.record_versions(
        history_table, data.landed_quotes(), data.table("fetch_log")
    )
    return history_table.read().drop("last_fetch_id")


def archive_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive stored ticks and return daily counts of archived, superseded and quarantined rows."""
    ticks = Dataset(spark, data_dir).table("raw_prices")
    return archive.archive_ticks(ticks, create_scratch_dir(spark, "archive")).manifest


def publish_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all accepted quotes, even if already stored; return the messages and their fields."""
    landed_quotes = Dataset(spark, data_dir).landed_quotes()
    return publish.publish_raw_prices(
        landed_quotes, _create_scratch_channel(spark)
    ).messages


def publish_latest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest price file records as keyed ticks and return them with their fields."""
    data = Dataset(spark, data_dir)
    lines = ensure_min_partitions(data.table("price_file_lines"))
    return publish.publish_latest_ticks(
        lines, data.table("instruments"), _create_scratch_channel(spark)
    )


def _prices_after_load(data: Dataset, backfill: bool) -> DataFrame:
    warehouse = create_seeded_warehouse(data)
    channel = _create_scratch_channel(data.spark)
    result = load.load_prices(
        warehouse, data.landed_quotes, AS_OF_DATE, backfill, channel
    )
    is_new = (F.col("loaded_by") == result.load_id).alias("is_new")
    return warehouse.stored_prices().select(
        *PRICE_KEY, "name", "country", "price", is_new
    )


def _create_scratch_channel(spark: SparkSession) -> FolderChannel:
    return FolderChannel(create_scratch_dir(spark, "messages"))

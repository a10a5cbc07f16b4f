"""Convert raw quote downloads to validated price rows and deduplicate overlapping downloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.columns import column, evaluate_once
from closebook.functions.numeric import finite
from closebook.functions.temporal import parse_quote_time
from closebook.schemas import COMMODITY, INDEX, PRICE_KEY

ACCEPTED = "accepted"
QUOTE_COLUMNS = (*PRICE_KEY, "name", "country", "price", "fetch_id")


def to_index_download(closes: DataFrame, fetch_id: int) -> DataFrame:
    """Convert a provider's table (``timestamp``, one column per ticker) to the landing schema."""
    close_structs = [
        F.struct(
            F.lit(ticker).alias("ticker"),
            column(ticker).try_cast("double").alias("close"),
        )
        for ticker in closes.drop("timestamp").columns
    ]
    return closes.select(
        F.lit(fetch_id).cast("bigint").alias("fetch_id"),
        F.col("timestamp").try_cast("timestamp_ntz"),
        F.array(*close_structs).alias("closes"),
    )


def ingest_index_quotes(downloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode index downloads into one quote per close, with country, name and ``status``."""
    quotes = downloads.select("fetch_id", "timestamp", F.inline("closes"))
    return _validate_against_catalog(quotes, catalog, INDEX, country=F.col("country"))


def ingest_commodity_quotes(histories: DataFrame, catalog: DataFrame) -> DataFrame:
    """Convert each commodity history row to a quote, with name and ``status``."""
    timestamp = evaluate_once(parse_quote_time("quote_time")).alias("timestamp")
    quotes = histories.select("fetch_id", timestamp, "ticker", "close")
    return _validate_against_catalog(
        quotes, catalog, COMMODITY, country=F.lit(None).cast("string")
    )


def validate_quotes(
    downloads: DataFrame, histories: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return all index and commodity quotes with their validation ``status``."""
    index_quotes = ingest_index_quotes(downloads, catalog)
    return index_quotes.unionByName(ingest_commodity_quotes(histories, catalog))


def get_accepted_quotes(
    downloads: DataFrame, histories: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return valid index and commodity quotes, including duplicates. Supports streaming inputs."""
    quotes = validate_quotes(downloads, histories, catalog)
    return quotes.where(F.col("status") == ACCEPTED).drop("status")


def first_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate by series and timestamp, preferring the earliest download, then lowest price."""
    return _deduplicate_quotes(quotes, F.col("fetch_id"))


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate by series and timestamp, preferring the latest download, then lowest price."""
    return _deduplicate_quotes(quotes, F.bitwise_not("fetch_id"))


def _deduplicate_quotes(quotes: DataFrame, rank: Column) -> DataFrame:
    preferred_quote = F.min(
        F.struct(rank.alias("rank"), "price", "fetch_id", "name", "country")
    )
    deduplicated = quotes.groupBy("ticker", "timestamp", "type").agg(
        preferred_quote.alias("best")
    )
    return deduplicated.select(*PRICE_KEY, "best.*").select(*QUOTE_COLUMNS)


def _validate_against_catalog(
    quotes: DataFrame, catalog: DataFrame, asset_class: str, country: Column
) -> DataFrame:
    """Join quotes to the catalog and set ``status`` to the first rejection reason, or accepted."""
    listed_assets = catalog.where(F.col("type") == asset_class).select(
        "ticker", "name", country.alias("country"), F.lit(True).alias("is_listed")
    )
    status = (
        F.when(F.col("is_listed").isNull(), "unlisted")
        .when(F.col("price").isNull(), "no_close")
        .when(F.col("timestamp").isNull(), "bad_time")
        .otherwise(ACCEPTED)
    )
    return (
        quotes.join(listed_assets, "ticker", "left")
        .withColumns({"type": F.lit(asset_class), "price": finite("close")})
        .select(*QUOTE_COLUMNS, status.alias("status"))
    )

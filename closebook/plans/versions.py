"""Maintain an SCD Type 2 history of downloaded closes so that past reports can be audited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.joins import lookup_join, stack
from closebook.operators.panel import Panel
from closebook.runtime import materialize, prepare_for_reuse
from closebook.schemas import PRICE_KEY
from closebook.sources.table import Table

_VERSIONS_SCHEMA = (
    "type string, ticker string, timestamp timestamp_ntz, version bigint, price double, "
    "fetch_id bigint, n_downloads bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "is_current boolean, last_fetch_id bigint"
)


def version_history_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark, path, "quote_versions", _VERSIONS_SCHEMA, (*PRICE_KEY, "version")
    )


def record_versions(history: Table, quotes: DataFrame, fetch_log: DataFrame) -> None:
    """Merge downloads newer than each close's ``last_fetch_id`` into the version history.

    The first download and each subsequent price change start a new version. It is valid from that
    download's start time (null if not logged) until the next version starts. Each run performs a
    single write and skips already processed downloads, so it is idempotent.
    """
    key_cols = list(PRICE_KEY)
    downloads = materialize(
        quotes.groupBy(*key_cols, "fetch_id").agg(F.min("price").alias("price"))
    )
    current_versions = prepare_for_reuse(
        history.matching(downloads, key_cols).where("is_current")
    )
    fetch_id = F.col("fetch_id")
    new_downloads = (
        downloads.join(
            current_versions.select(*key_cols, "last_fetch_id"), key_cols, "left"
        )
        .where(F.col("last_fetch_id").isNull() | (fetch_id > F.col("last_fetch_id")))
        .withColumns({"last_fetch_id": fetch_id, "n_downloads": F.lit(1)})
    )
    start_times = fetch_log.select("fetch_id", F.col("started_at").alias("valid_from"))
    observations = stack(
        [current_versions, lookup_join(new_downloads, start_times, ["fetch_id"])]
    )

    # The stored current version sorts first and seeds the running sum with its version number.
    price_changed = ~F.col("price").eqNullSafe(F.col("price_before"))
    versions = (
        Panel.of(observations, key_cols, ["fetch_id"])
        .with_previous("price_before", "price")
        .running_sum("number", F.coalesce("version", price_changed.cast("bigint")))
        .rows.groupBy(*key_cols, F.col("number").alias("version"))
        .agg(
            F.min("price").alias("price"),
            F.min("fetch_id").alias("fetch_id"),
            F.sum("n_downloads").alias("n_downloads"),
            F.min_by("valid_from", "fetch_id").alias("valid_from"),
            F.max("last_fetch_id").alias("last_fetch_id"),
            F.bool_or(F.col("is_current").isNull()).alias("has_new_download"),
        )
    )
    successor = F.col("successor")
    with_successor = Panel.of(versions, key_cols, ["version"]).with_next(
        "successor", F.struct("valid_from")
    )
    history_rows = with_successor.rows.withColumns(
        {"valid_to": successor["valid_from"], "is_current": successor.isNull()}
    )
    history.upsert(history_rows.where("has_new_download OR NOT is_current"))

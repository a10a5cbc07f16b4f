"""A directory of input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.temporal import timestamp_literal
from closebook.operators.joins import union_asset_classes
from closebook.operators.quotes import get_accepted_quotes, validate_quotes
from closebook.operators.reshape import top_values
from closebook.schemas import ASSET_CLASSES, TABLES
from closebook.sources.catalog import starter_catalog
from closebook.sources.files import StoragePath, stream_files

_SUFFIX = ".parquet"


@dataclass(frozen=True)
class Dataset:
    """Reads known tables with their declared schemas and infers the schema of any other table.

    With ``use_starter_catalog``, the built-in instruments replace the ``instruments`` table.
    """

    spark: SparkSession
    path: str
    use_starter_catalog: bool = False

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(TABLES[name]) if name in TABLES else self.spark.read
        )
        return reader.parquet(f"{self.path}/{name}{_SUFFIX}")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        # The file source rejects a single-file path but accepts a glob that matches it.
        glob = f"{self.path}/{{{name}{_SUFFIX}}}"
        return stream_files(self.spark, glob, TABLES[name], files_per_batch)

    def catalog(self) -> DataFrame:
        """Return the instruments. A missing table is an error, as all quotes would be rejected."""
        if self.use_starter_catalog:
            return starter_catalog(self.spark)
        return self.table("instruments")

    def landed_quotes(self, since: date | None = None) -> DataFrame:
        """Return accepted index and commodity quotes, optionally on or after ``since``."""
        return get_accepted_quotes(*self._downloads(since), self.catalog())

    def quote_statuses(self, since: date | None = None) -> dict[str, int]:
        """Count quotes by validation status: accepted, or the rejection reason."""
        validated = validate_quotes(*self._downloads(since), self.catalog())
        return dict(validated.groupBy("status").count().collect())

    def _downloads(self, since: date | None) -> tuple[DataFrame, DataFrame]:
        index_quotes = self.table("index_quotes")
        commodity_quotes = self.table("commodity_quotes")
        if since:
            index_quotes = index_quotes.where(
                F.col("timestamp") >= timestamp_literal(since)
            )
            # Valid times sort lexicographically. Parquet predicate pushdown needs the raw string.
            commodity_quotes = commodity_quotes.where(
                F.col("quote_time") >= since.isoformat()
            )
        return index_quotes, commodity_quotes

    def stored_prices(self) -> DataFrame:
        """Union the stored daily closes of both asset classes, labeled by ``type``."""
        return union_asset_classes(
            {name: self.table(f"raw_{name}_prices") for name in ASSET_CLASSES}
        )

    def top_values(
        self,
        table: str,
        name: str,
        limit: int | None = None,
        default: Sequence | None = None,
    ) -> DataFrame:
        """Return a column's most frequent values, or ``default`` if the table does not exist."""
        if (
            default is None
            or StoragePath(self.spark, f"{self.path}/{table}{_SUFFIX}").exists()
        ):
            return top_values(self.table(table), name, limit)
        defaults_df = self.spark.range(1).select(
            F.posexplode(F.lit(list(default)[:limit]))
        )
        return defaults_df.selectExpr(
            "col AS value", "0L AS n_records", "pos + 1L AS position"
        )

    def tables_like(
        self, pattern: str, exclude: str | None = None
    ) -> dict[str, DataFrame]:
        """Return tables matching ``pattern`` but not ``exclude``, keyed by lowercase name."""
        entries = StoragePath(self.spark, self.path).child_names()
        names = [
            entry.removesuffix(_SUFFIX) for entry in entries if entry.endswith(_SUFFIX)
        ]
        return {
            name.lower(): self.table(name)
            for name in names
            if _matches_name_filter(name, pattern, exclude)
        }


def catalog_tables_like(
    spark: SparkSession, schema_pattern: str, pattern: str, exclude: str | None = None
) -> dict[str, DataFrame]:
    """Find session catalog tables as in :meth:`Dataset.tables_like`, keyed by ``schema.table``."""
    schemas = [
        db.name
        for db in spark.catalog.listDatabases()
        if _matches_ilike(db.name, schema_pattern)
    ]
    return {
        f"{schema}.{table.name}": spark.table(f"`{schema}`.`{table.name}`")
        for schema in schemas
        for table in spark.catalog.listTables(schema)
        if not table.isTemporary and _matches_name_filter(table.name, pattern, exclude)
    }


def _matches_name_filter(name: str, pattern: str, exclude: str | None) -> bool:
    return _matches_ilike(name, pattern) and not (
        exclude and _matches_ilike(name, exclude)
    )


def _matches_ilike(name: str, pattern: str) -> bool:
    """Match as SQL ``ILIKE``: case-insensitive, ``%`` for any string, ``_`` for one character."""
    regex = re.escape(pattern).replace("%", ".*").replace("_", ".")
    return re.fullmatch(regex, name, re.IGNORECASE) is not None

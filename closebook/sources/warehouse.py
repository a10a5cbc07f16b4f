"""Warehouse tables for each asset class: daily prices and the derived returns and metrics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.joins import stack, union_asset_classes
from closebook.runtime import Result, map_in_parallel
from closebook.schemas import ASSET_CLASSES, INDEX, TABLES
from closebook.sources.table import Table

# Lineage columns: the run or stream that loaded a price, and its source download or message.
_PROVENANCE_SCHEMA = "loaded_by string, source_id bigint"
_RETURNS_SCHEMA = "ticker string, timestamp timestamp_ntz, price double, prev_price double, daily_return double"
_METRICS_SCHEMA = (
    "ticker string, timestamp timestamp_ntz, rolling_avg_mo double, weekly_avg_return double, "
    "rolling_volatility_mo double, trend string, daily_return double, sharpe_mo double, "
    "z_score_mo double"
)


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables, each unique on ticker and timestamp and partitioned by month."""

    spark: SparkSession
    path: str

    def prices(self, asset_class: str) -> Table:
        name = f"raw_{asset_class}_prices"
        return self._table(name, f"{TABLES[name]}, {_PROVENANCE_SCHEMA}")

    def returns(self, asset_class: str) -> Table:
        dimension_schema = (
            "type string, country string" if asset_class == INDEX else "type string"
        )
        return self._table(
            f"stg_{asset_class}_returns", f"{dimension_schema}, {_RETURNS_SCHEMA}"
        )

    def metrics(self, asset_class: str) -> Table:
        return self._table(f"stg_{asset_class}_metrics", _METRICS_SCHEMA)

    @property
    def quality_report_path(self) -> str:
        return f"{self.path}/quality_report"

    def stored_prices(self) -> DataFrame:
        """Union the prices of both asset classes, labeled by ``type``."""
        if not any(self.prices(name).exists() for name in ASSET_CLASSES):
            raise FileNotFoundError(f"There are no price tables in {self.path}.")
        return union_asset_classes(
            {name: self.prices(name).read() for name in ASSET_CLASSES}
        )

    def price_history(self) -> DataFrame:
        """Return prices in the analytics input schema.

        ``row_id`` is constant because there are no duplicate days that need a tiebreaker.
        """
        closes = self.stored_prices().withColumnRenamed("price", "close")
        return closes.select(
            F.lit(0).alias("row_id"), "type", "timestamp", "ticker", "close"
        )

    def stored_returns(self) -> DataFrame:
        return stack(self.returns(name).read() for name in ASSET_CLASSES)

    def stored_metrics(self) -> DataFrame:
        return union_asset_classes(
            {name: self.metrics(name).read() for name in ASSET_CLASSES}
        )

    def create(self) -> None:
        """Create any missing price tables, leaving existing ones unchanged."""
        self.for_each_class(lambda name: self.prices(name).create())

    def import_prices(self, prices: DataFrame) -> None:
        """Import externally stored prices, skipping keys that already exist."""
        imported = prices.withColumns(
            {"loaded_by": F.lit("import"), "source_id": F.lit(None).cast("bigint")}
        )
        self.for_each_class(
            lambda name: self.prices(name).insert_absent(
                filter_by_asset_class(imported, name)
            )
        )

    def for_each_class(self, action: Callable[[str], Result]) -> dict[str, Result]:
        """Run ``action`` for both asset classes in parallel; their tables are independent."""
        return dict(
            zip(ASSET_CLASSES, map_in_parallel(self.spark, action, ASSET_CLASSES))
        )

    def _table(self, name: str, schema: str) -> Table:
        return Table(self.spark, self.path, name, schema, key=("ticker", "timestamp"))


def filter_by_asset_class(df: DataFrame, asset_class: str) -> DataFrame:
    """Return the rows of one asset class.

    On unioned tables, Spark prunes the other class's scan. As a literal, ``type`` is also optimized
    out of later groupings, which can then share a shuffle with a join on ticker and timestamp.
    """
    return df.where(F.col("type") == asset_class).withColumn("type", F.lit(asset_class))

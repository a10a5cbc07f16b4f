"""Load new and late-arriving prices and recompute only the affected returns and metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.temporal import truncate_to_month
from closebook.operators.joins import lookup_join, stack
from closebook.operators.metrics import MONTH_ROWS, rolling_metrics, with_metrics
from closebook.operators.panel import trailing_window
from closebook.operators.quotes import first_quotes
from closebook.operators.returns import staged_returns
from closebook.plans.load import to_price_rows, new_load_id
from closebook.runtime import cached, materialize
from closebook.sources.table import Table
from closebook.sources.warehouse import Warehouse, filter_by_asset_class


def repair_metrics(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Load quotes of any date and incrementally update the models to match a full refresh.

    A new price affects its own return and the next, and therefore the metrics of its own row and
    the following 20. Only those rows are written and returned, with ``is_new`` marking inserts.
    Prices are written last so that a retry after an interruption finds the same rows to repair.

    A missing metrics table is first built from the stored prices. A returns table is repaired
    only if it exists.
    """
    load_id = new_load_id("repair")

    def repair_asset_class(asset_class: str) -> DataFrame:
        prices = warehouse.prices(asset_class)
        returns = warehouse.returns(asset_class)
        metrics = warehouse.metrics(asset_class)
        if not metrics.exists():
            metrics.overwrite(
                rolling_metrics(staged_returns(prices.read(), keys=["ticker"]))
            )

        with cached(
            to_price_rows(
                first_quotes(filter_by_asset_class(quotes, asset_class)), load_id
            )
        ) as incoming:
            new_prices = materialize(
                prices.without(incoming, prices.matching(incoming))
            )
        repaired = materialize(
            _get_affected_rows(prices, new_prices).withColumn(
                "type", F.lit(asset_class)
            )
        )
        if returns.exists():
            returns.upsert(repaired)
        metrics.upsert(repaired, removed=F.col("rolling_avg_mo").isNull())
        prices.append(new_prices)
        return repaired

    return stack(warehouse.for_each_class(repair_asset_class).values())


def _get_affected_rows(prices: Table, new_prices: DataFrame) -> DataFrame:
    existing_rows = _get_neighbouring_months(prices, new_prices).withColumn(
        "is_new", F.lit(False)
    )
    new_rows = new_prices.select(*prices.columns, F.lit(True).alias("is_new"))

    def flag_affected(window: WindowSpec) -> dict[str, Column]:
        return {
            "is_affected": F.bool_or("is_new").over(
                trailing_window(window, MONTH_ROWS + 1)
            )
        }

    panel = with_metrics(
        staged_returns(existing_rows.unionByName(new_rows), keys=["ticker"])
    )
    affected = panel.rolling(flag_affected, preceding=MONTH_ROWS).rows.where(
        "is_affected"
    )
    return affected.drop("is_affected", "name", "loaded_by", "source_id")


def _get_neighbouring_months(prices: Table, new_prices: DataFrame) -> DataFrame:
    """Return each ticker's stored prices for months within 20 rows of a month with a new price.

    Finding these months shuffles only the affected tickers' monthly row counts. Downstream window
    functions then process just a few months of those tickers, regardless of history length.
    """
    month = truncate_to_month("timestamp").alias("month")
    ticker_history = prices.read().join(
        new_prices.select("ticker"), "ticker", "left_semi"
    )
    combined = stack(
        [
            ticker_history.select("ticker", month, F.lit(False).alias("is_new")),
            new_prices.select("ticker", month, F.lit(True).alias("is_new")),
        ]
    )
    monthly_counts = combined.groupBy("ticker", "month").agg(
        F.count("*").alias("size"), F.bool_or("is_new").alias("has_new")
    )
    window_asc = Window.partitionBy("ticker").orderBy("month")
    window_desc = Window.partitionBy("ticker").orderBy(F.desc("month"))
    last_row = F.col("last_row")
    has_new = F.col("has_new")
    first_row = last_row - F.col("size") + 1
    distance = F.least(
        first_row - F.max(F.when(has_new, last_row)).over(window_asc),
        F.min(F.when(has_new, first_row)).over(window_desc) - last_row,
    )
    required_months = materialize(
        monthly_counts.withColumn("last_row", F.sum("size").over(window_asc))
        .withColumn("distance", distance)
        .where(F.col("distance") <= MONTH_ROWS)
        .select("ticker", "month")
    )
    candidates = prices.read(
        since=required_months.agg(F.min("month")).first()[0]
    ).select("*", month)
    return lookup_join(
        candidates, required_months, ["ticker", "month"], "left_semi"
    ).drop("month")

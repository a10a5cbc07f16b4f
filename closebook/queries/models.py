"""Warehouse models for returns and metrics, and the jobs that build them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators import metrics, returns
from closebook.plans import refresh, restate
from closebook.plans.repair import repair_metrics
from closebook.plans.tick_models import TICK_RETURN_COLUMNS, rebuild_tick_models
from closebook.queries.inputs import (
    AS_OF_DATE,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from closebook.runtime import create_scratch_dir
from closebook.schemas import PRICE_KEY, SERIES_KEY
from closebook.sources.dataset import Dataset


def staged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous price and daily return to each stored price."""
    rows = returns.staged_returns(Dataset(spark, data_dir).stored_prices()).rows
    return rows.select(
        "type", "country", "ticker", "timestamp", "price", "prev_price", "daily_return"
    )


def rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and weekly mean return, volatility, Sharpe, z-score and trend per day."""
    return metrics.rolling_metrics(
        returns.staged_returns(Dataset(spark, data_dir).stored_prices())
    )


def tick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored tick's return relative to the previous tick."""
    ticks = Dataset(spark, data_dir).table("raw_prices")
    return returns.tick_returns(ticks).rows.select("row_id", *TICK_RETURN_COLUMNS)


def rebuild_tick_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild tick returns and metrics, validate the returns and return the metrics table."""
    ticks = Dataset(spark, data_dir).table("raw_prices")
    return rebuild_tick_models(ticks, create_scratch_dir(spark, "ticks")).metrics


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild returns and metrics from stored prices and report on the 22 data quality checks."""
    data = Dataset(spark, data_dir)
    return refresh.refresh_warehouse(create_empty_warehouse(data), data.stored_prices())


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an empty warehouse and return the latest price and metrics for each series."""
    data = Dataset(spark, data_dir)
    warehouse = create_empty_warehouse(data)
    refresh.bootstrap_warehouse(warehouse, data.landed_quotes, AS_OF_DATE)
    latest_prices = (
        warehouse.stored_returns()
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("timestamp").alias("timestamp"),
            F.count("*").alias("n_prices"),
            F.max_by("price", "timestamp").alias("price"),
            F.max_by("daily_return", "timestamp").alias("daily_return"),
        )
    )
    metric_columns = ("rolling_avg_mo", "rolling_volatility_mo", "sharpe_mo")
    stored_metrics = warehouse.stored_metrics().select(*PRICE_KEY, *metric_columns)
    return latest_prices.join(stored_metrics, list(PRICE_KEY), "left")


def repair_metrics_after_late_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all landed quotes to the stored prices and return the recomputed metric rows."""
    data = Dataset(spark, data_dir)
    return repair_metrics(create_seeded_warehouse(data), data.landed_quotes()).select(
        *PRICE_KEY, "is_new", "daily_return", "rolling_avg_mo", "rolling_volatility_mo"
    )


def restate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest closes and report which published returns and volatilities changed."""
    data = Dataset(spark, data_dir)
    return restate.restate_metrics(create_seeded_warehouse(data), data.landed_quotes())

"""Daily market views of the stored prices, plus completeness and consistency audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import audit, behaviour, intraday, market
from closebook.operators.close_screen import validate_closes
from closebook.operators.returns import (
    nullify_implausible_returns,
    price_returns,
    staged_returns,
)
from closebook.queries.inputs import plausible_history_returns, plausible_stored_returns
from closebook.sources.dataset import Dataset


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers per asset class and day."""
    return market.top_movers(
        staged_returns(Dataset(spark, data_dir).stored_prices()).rows
    )


def compute_country_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining indices per country and day, with the advance-decline line."""
    indices = Dataset(spark, data_dir).table("raw_index_prices")
    return market.market_breadth(
        staged_returns(indices, keys=["ticker"]).rows, by="country"
    )


def rolling_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's rolling beta to its asset class over its last 20 returns."""
    return market.rolling_market_beta(
        plausible_stored_returns(Dataset(spark, data_dir))
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trading days on which an instrument is missing an expected price."""
    data = Dataset(spark, data_dir)
    return audit.missing_trading_days(
        data.stored_prices(), data.table("instruments"), data.table("exchanges")
    )


def reconcile_tick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each tick to the last close before its day and flag reported return mismatches."""
    data = Dataset(spark, data_dir)
    return audit.reconcile_tick_returns(data.table("raw_prices"), data.stored_prices())


def screen_vendor_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vendor tick as valid, a bad print, a resent duplicate or unusable."""
    return intraday.validate_ticks(Dataset(spark, data_dir).table("vendor_ticks"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility and jump share per ticker and day from valid vendor ticks."""
    return intraday.realized_volatility(Dataset(spark, data_dir).table("vendor_ticks"))


def screen_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored close as valid, missing, zero, stale or a decimal point error."""
    return validate_closes(Dataset(spark, data_dir).stored_prices())


def build_country_composites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted composite (base 100) of each country's indices, with its drawdown."""
    indices = Dataset(spark, data_dir).table("raw_index_prices")
    return behaviour.compute_composite_levels(
        nullify_implausible_returns(price_returns(indices, ["ticker"])).rows
    )


def tail_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's mean return on the worst 5% of days for its asset class."""
    return behaviour.compute_tail_exposure(
        plausible_history_returns(Dataset(spark, data_dir)).rows
    )


def variance_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each instrument's full history for momentum or mean reversion within a week."""
    return behaviour.compute_variance_ratios(
        plausible_history_returns(Dataset(spark, data_dir))
    )

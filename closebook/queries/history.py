"""Risk and performance queries over each instrument's price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import backtests, market, risk
from closebook.operators.returns import clean_price_history
from closebook.queries.inputs import history_returns, plausible_history_returns
from closebook.schemas import PRICE_KEY, SERIES_KEY
from closebook.sources.dataset import Dataset


def price_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's return, 7-day average close, 7-day volatility and drawdown."""
    return risk.price_analytics(history_returns(Dataset(spark, data_dir)))


def sharpe_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's Sharpe ratio over its full history."""
    return risk.sharpe_ratios(history_returns(Dataset(spark, data_dir)).rows)


def return_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each daily return over a 7-day rolling window."""
    scored = risk.with_volatility(history_returns(Dataset(spark, data_dir)))
    return scored.rows.select(*PRICE_KEY, "daily_return", "z_score")


def volatility_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each instrument's latest 7-day volatility in its history."""
    latest = risk.latest_risk(history_returns(Dataset(spark, data_dir)))
    return latest.select(
        *SERIES_KEY, "last_volatility", "n_values", "volatility_pctile"
    )


def decayed_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily EWMA volatility, which avoids the jumps caused by a fixed window."""
    return risk.decayed_volatility(history_returns(Dataset(spark, data_dir)))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drawdown episode with its peak, trough, depth and recovery time."""
    return risk.drawdown_episodes(
        clean_price_history(Dataset(spark, data_dir).table("price_history"))
    )


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end closes and monthly returns, ranked by return within each asset class."""
    history = Dataset(spark, data_dir).table("price_history")
    return market.monthly_performance(clean_price_history(history))


def backtest_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily 95% value at risk from the preceding year's returns and flag breaches."""
    return backtests.value_at_risk(history_returns(Dataset(spark, data_dir)))


def backtest_sharpe_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the top quintile by prior-month Sharpe ratio against its whole asset class."""
    return backtests.sharpe_rotation(
        plausible_history_returns(Dataset(spark, data_dir))
    )

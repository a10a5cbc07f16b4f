"""Machine learning queries: forecasting, clustering and anomaly scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.learning import (
    next_trend,
    regimes,
    risk_groups,
    suspect_ticks,
    volatility_forecast,
)
from closebook.queries.inputs import plausible_history_returns, plausible_stored_returns
from closebook.sources.dataset import Dataset

# Each model trains on data before its cutoff date and predicts from that date onward.
VOLATILITY_CUTOFF = date(2025, 4, 1)
TREND_CUTOFF = date(2025, 6, 2)


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's forecast and actual volatility over the next seven days."""
    returns = plausible_history_returns(Dataset(spark, data_dir))
    return volatility_forecast.forecast_volatility(returns, VOLATILITY_CUTOFF)


def predict_next_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each instrument's next move is up, with the actual outcome."""
    returns = plausible_stored_returns(Dataset(spark, data_dir))
    return next_trend.predict_next_trend(returns, TREND_CUTOFF)


def cluster_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group instruments into five clusters by mean return and volatility."""
    returns = plausible_stored_returns(Dataset(spark, data_dir))
    return risk_groups.cluster_risk_profiles(returns.rows)


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the volatility regime of each day in the price history as calm or turbulent."""
    return regimes.classify_volatility_regimes(
        plausible_history_returns(Dataset(spark, data_dir))
    )


def score_suspect_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank likely bad prints among the stored ticks that pass the range checks."""
    data = Dataset(spark, data_dir)
    return suspect_ticks.score_suspect_ticks(
        data.table("raw_prices"), data.stored_prices()
    )

"""Predict the probability that the next return in a series is positive."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.numeric import clamp, trend_label
from closebook.functions.temporal import timestamp_literal
from closebook.operators.metrics import MONTH_ROWS, WEEK_ROWS
from closebook.operators.panel import Panel, trailing_window
from closebook.runtime import materialize

# Regularisation strength in pseudo-observations. Shrinks the model towards each trend's base rate.
PRIOR_STRENGTH = 50
MIN_PROBABILITY = 1e-3

_CONVERGENCE_TOLERANCE = 1e-3
_FEATURES = ("move", "weekly_drift", "habit", "up_share", "flat_share")


def predict_next_trend(returns: Panel, cutoff: date) -> DataFrame:
    """Return ``trend``, ``probability_up`` and the ``next_up`` label from ``cutoff`` onwards.

    The baseline is the rate at which each trend was followed by a positive return. A regularised
    logistic regression adjusts it using return size, recent drift and the series' tendency towards
    momentum or reversal. To avoid look-ahead bias, both are fitted only on pairs of returns before
    the cutoff, and each prediction uses only the current and preceding rows.
    """
    valid_returns = returns.where(F.col("daily_return").isNotNull())
    lagged_returns = valid_returns.with_previous("previous_return", "daily_return")
    features_df = lagged_returns.rolling(
        _build_features, preceding=MONTH_ROWS - 1, following=1
    ).rows
    trend = trend_label("daily_return").alias("trend")
    samples_df = materialize(
        features_df.select(
            *returns.keys, "timestamp", trend, "next_up", "known_at", *_FEATURES
        )
    )

    cutoff_ts = timestamp_literal(cutoff)
    is_train = F.col("known_at") < cutoff_ts
    counts_df = (
        samples_df.where(is_train)
        .groupBy("trend")
        .agg(F.count_if("next_up"), F.count("*"))
    )
    base_log_odds = F.lit(0.0)
    for label, up_count, total_count in counts_df.collect():
        odds = (up_count + 1) / (total_count - up_count + 1)
        base_log_odds = F.when(F.col("trend") == label, math.log(odds)).otherwise(
            base_log_odds
        )

    raw_probability = _fit_logistic_regression(
        samples_df.where(is_train), base_log_odds
    )
    probability = clamp(raw_probability, MIN_PROBABILITY, 1 - MIN_PROBABILITY).alias(
        "probability_up"
    )
    test_df = samples_df.where(F.col("timestamp") >= cutoff_ts)
    return test_df.select(*returns.keys, "timestamp", "trend", "next_up", probability)


def _fit_logistic_regression(train_df: DataFrame, base_log_odds: Column) -> Column:
    """Fit an L2-regularised logistic regression and return its probability expression.

    Predictions shrink towards ``base_log_odds`` on small training sets. Each iteration runs one
    aggregation and uses an upper bound on the Hessian, so it cannot overshoot (Böhning, 1992).
    """
    features = [F.lit(1.0), *map(F.col, _FEATURES)]

    def sum_feature_products(*cols: Column) -> np.ndarray:
        sums_df = train_df.agg(
            *(F.zeroifnull(F.sum(x * y)) for y in cols for x in features)
        )
        return np.reshape(sums_df.first(), (len(cols), -1))

    def predict_proba(weights: np.ndarray) -> Column:
        correction = sum(
            weight * feature for weight, feature in zip(weights.tolist(), features)
        )
        return 1 / (1 + F.exp(-base_log_odds - correction))

    hessian_bound = sum_feature_products(*features) / 4 + PRIOR_STRENGTH * np.eye(
        len(features)
    )
    weights = np.zeros(len(features))
    while True:
        gradient = sum_feature_products(
            F.col("next_up").cast("double") - predict_proba(weights)
        )[0]
        step = np.linalg.solve(hessian_bound, gradient - PRIOR_STRENGTH * weights)
        weights += step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return predict_proba(weights)


def _build_features(series: WindowSpec) -> dict[str, Column]:
    """Build features and labels, scaling returns by their monthly RMS to keep features bounded."""
    week_window = trailing_window(series, WEEK_ROWS)
    month_window = trailing_window(series, MONTH_ROWS)
    daily_return = F.col("daily_return")
    rms_return = F.sqrt(F.avg(daily_return * daily_return).over(month_window))
    sign_agreement = F.signum(daily_return * F.col("previous_return"))

    def scale_by_rms(value: Column) -> Column:
        return F.zeroifnull(F.try_divide(value, rms_return))

    return {
        "move": scale_by_rms(daily_return),
        "weekly_drift": scale_by_rms(F.avg(daily_return).over(week_window)),
        "habit": F.signum(daily_return)
        * F.zeroifnull(F.avg(sign_agreement).over(month_window)),
        "up_share": F.avg((daily_return > 0).cast("double")).over(month_window) - 0.5,
        "flat_share": F.avg((daily_return == 0).cast("double")).over(week_window),
        "next_up": F.lead(daily_return > 0).over(series),
        "known_at": F.lead("timestamp").over(series),
    }

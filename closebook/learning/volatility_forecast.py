"""Forecast next week's volatility from trailing weekly and monthly values (after Corsi, 2009)."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.temporal import timestamp_literal
from closebook.operators.metrics import MONTH_ROWS, WEEK_ROWS
from closebook.operators.panel import Panel, trailing_window
from closebook.operators.risk import aggregate_full_window
from closebook.runtime import materialize

# Regularisation strength in pseudo-observations. Shrinks the forecast towards recent volatility.
PRIOR_STRENGTH = 5

_FEATURES = ("recent", "weekly_move", "monthly_move")


def forecast_volatility(returns: Panel, cutoff: date) -> DataFrame:
    """Compute a ``forecast`` for each return from ``cutoff`` onwards with a full month of history.

    ``recent`` is the volatility of the last 7 returns, and ``actual`` that of the next 7, if
    available. A single linear correction to ``recent`` is fitted across all series. To avoid
    look-ahead bias, it is trained only on weeks ending before the cutoff, and each forecast uses
    only the current and preceding rows.
    """
    valid_returns = returns.where(F.col("daily_return").isNotNull())
    features_df = valid_returns.rolling(
        _build_features, preceding=MONTH_ROWS - 1, following=WEEK_ROWS
    ).rows
    samples_df = materialize(
        features_df.where("has_full_month").select(
            *returns.keys, "timestamp", "actual", "known_at", *_FEATURES
        )
    )
    cutoff_ts = timestamp_literal(cutoff)
    correction = _fit_ridge_correction(samples_df.where(F.col("known_at") < cutoff_ts))
    forecast = F.greatest(F.col("recent") + correction, F.lit(0.0)).alias("forecast")
    test_df = samples_df.where(F.col("timestamp") >= cutoff_ts)
    return test_df.select(*returns.keys, "timestamp", "recent", "actual", forecast)


def _fit_ridge_correction(train_df: DataFrame) -> Column:
    """Fit a ridge regression to the residuals using a single aggregation.

    The correction shrinks towards zero on small training sets and is zero on an empty one.
    """
    features = [F.lit(1.0), *map(F.col, _FEATURES)]
    residual = F.col("actual") - F.col("recent")
    sums_df = train_df.agg(
        *(F.zeroifnull(F.sum(x * y)) for x in features for y in (*features, residual))
    )
    xtx, xty = np.hsplit(
        np.reshape(sums_df.first(), (len(features), -1)), [len(features)]
    )
    mean_squares = xtx.diagonal() / max(xtx[0, 0], 1)
    weights = np.linalg.lstsq(xtx + np.diag(PRIOR_STRENGTH * mean_squares), xty)[0]
    return sum(
        weight * feature for weight, feature in zip(weights.ravel().tolist(), features)
    )


def _build_features(series: WindowSpec) -> dict[str, Column]:
    week_window = trailing_window(series, WEEK_ROWS)
    month_window = trailing_window(series, MONTH_ROWS)
    next_week_window = series.rowsBetween(1, WEEK_ROWS)
    mean_abs_return = F.avg(F.abs("daily_return"))
    return {
        "recent": F.stddev_samp("daily_return").over(week_window),
        "weekly_move": mean_abs_return.over(week_window),
        "monthly_move": mean_abs_return.over(month_window),
        "has_full_month": F.lag("timestamp", MONTH_ROWS - 1).over(series).isNotNull(),
        "actual": aggregate_full_window(
            F.stddev_samp, "daily_return", next_week_window, WEEK_ROWS
        ),
        "known_at": F.lead("timestamp", WEEK_ROWS).over(series),
    }

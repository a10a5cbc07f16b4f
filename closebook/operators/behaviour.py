"""Market behaviour metrics: composite levels, tail exposure, and trend or mean reversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from closebook.operators.joins import lookup_join
from closebook.operators.panel import Panel
from closebook.runtime import prepare_for_reuse
from closebook.schemas import PRICE_KEY, SERIES_KEY

BASE_LEVEL = 100.0
STRESS_PERCENT = 5
HORIZON = 5
# Two-sided critical value of the standard normal distribution at the 5% significance level.
CRITICAL_Z = 1.96

# Variance below this threshold is treated as floating-point noise.
_MIN_VARIANCE = 1e-18


def compute_composite_levels(returns: DataFrame, by: str = "country") -> DataFrame:
    """Compute an equal-weighted, daily rebalanced composite and its ``drawdown`` for each group.

    ``level`` is 100 before the group's first return. Mean returns are chain-linked, so constituent
    changes and market closures do not cause jumps. A null key is treated as a regular group.
    """
    daily_means = (
        returns.where(F.col("daily_return") > -1)
        .groupBy(by, "timestamp")
        .agg(
            F.count("*").alias("n_members"), F.avg("daily_return").alias("mean_return")
        )
    )
    log_growth = F.col("growth")
    panel = Panel.of(prepare_for_reuse(daily_means), [by]).running_sum(
        "growth", F.log1p("mean_return")
    )
    return panel.running_max("peak", F.greatest(log_growth, F.lit(0.0))).rows.select(
        *daily_means.columns,
        (BASE_LEVEL * F.exp(log_growth)).alias("level"),
        F.expm1(log_growth - F.col("peak")).alias("drawdown"),
    )


def compute_tail_exposure(
    returns: DataFrame, percent: float = STRESS_PERCENT
) -> DataFrame:
    """Compute each series' mean return on the worst ``percent`` of its asset class's days.

    This ``stress_return`` is the marginal expected shortfall (Acharya et al., 2017). Days are
    ranked by the class's mean return, with ties broken by earliest date. ``downside_capture`` is
    its ratio to the class's return on the same days, so it is negative for a hedge. Both are null
    for a series that has returns, but none on a stress day.
    """
    non_null = prepare_for_reuse(
        returns.select(*PRICE_KEY, "daily_return").dropna(subset="daily_return")
    )
    daily = non_null.groupBy("type", "timestamp").agg(
        F.avg("daily_return").alias("class_return")
    )
    ranked = Panel.of(
        prepare_for_reuse(daily), ["type"], ["class_return", "timestamp"]
    ).numbered("place")
    stress_days = (
        ranked.with_totals(n_days=F.count("*"))
        .rows.where(100 * (F.col("place") - 1) < percent * F.col("n_days"))
        .select(daily.columns)
    )
    stress_return = F.avg(
        F.when(F.col("class_return").isNotNull(), F.col("daily_return"))
    )
    return (
        lookup_join(non_null, prepare_for_reuse(stress_days), ["type", "timestamp"])
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_returns"),
            F.count("class_return").alias("n_stress_days"),
            stress_return.alias("stress_return"),
            F.try_divide(stress_return, F.avg("class_return")).alias(
                "downside_capture"
            ),
        )
    )


def compute_variance_ratios(returns: Panel, horizon: int = HORIZON) -> DataFrame:
    """Classify each series as ``trending``, ``reverting`` or ``random_walk``.

    ``variance_ratio`` is the ``horizon``-day variance divided by ``horizon`` times the daily
    variance, so it measures the error of square-root-of-time risk scaling. ``z_score`` is robust to
    heteroskedasticity (Lo and MacKinlay, 1988). Null returns are excluded from lagged products. The
    ratio, z-score and label are null if a series is too short for the horizon or its returns are
    constant.
    """
    if horizon < 2:
        raise ValueError("The horizon must be at least two days.")
    weights = {lag: 2 * (1 - lag / horizon) for lag in range(1, horizon)}
    log_return = F.log1p("daily_return")
    excess = F.col("excess")

    def compute_lagged_products(window: WindowSpec) -> dict[str, Column]:
        return {
            f"product_{lag}": excess * F.lag(excess, lag).over(window)
            for lag in weights
        }

    with_drift = returns.with_totals(drift=F.avg(log_return))
    demeaned = with_drift.with_columns(excess=log_return - F.col("drift"))
    terms = [weight * F.col(f"product_{lag}") for lag, weight in weights.items()]
    autocov_sum = F.when(F.avg(excess * excess) > _MIN_VARIANCE, sum(map(F.sum, terms)))
    z_score = F.try_divide(
        autocov_sum, F.sqrt(sum(F.sum(term * term) for term in terms))
    )
    label = F.when(z_score > CRITICAL_Z, "trending").when(
        z_score < -CRITICAL_Z, "reverting"
    )
    return (
        demeaned.rolling(compute_lagged_products, preceding=horizon - 1)
        .rows.groupBy(*SERIES_KEY)
        .agg(
            F.count(excess).alias("n_returns"),
            (1 + F.try_divide(autocov_sum, F.sum(excess * excess))).alias(
                "variance_ratio"
            ),
            z_score.alias("z_score"),
            label.when(z_score.isNotNull(), "random_walk").alias("behaviour"),
        )
    )

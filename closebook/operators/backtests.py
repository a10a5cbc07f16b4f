"""Backtests over long price histories, using only prior data to avoid look-ahead bias."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.temporal import truncate_to_month
from closebook.operators.joins import with_group_aggregates
from closebook.operators.panel import Panel
from closebook.runtime import materialize
from closebook.schemas import SERIES_KEY

# Scores that are equal to this many decimal places rank as ties.
SCORE_PLACES = 9

_BLOCK_ROWS = 25


def value_at_risk(
    returns: Panel, lookback: int = 250, min_periods: int = 60, n_quantiles: int = 20
) -> DataFrame:
    """Backtest historical ``value_at_risk`` and ``expected_shortfall`` against realised returns.

    The tail is the worst ``1 / n_quantiles`` (rounded up) of up to ``lookback`` prior returns. VaR
    is the loss at the tail's cutoff, and expected shortfall is its mean loss. ``is_breach`` flags a
    loss strictly above VaR, and ``breach_rate`` is the running fraction of such days. Days with
    fewer than ``min_periods`` prior returns are excluded.
    """
    value = F.col("daily_return")
    max_tail_size = math.ceil(lookback / n_quantiles)
    block_size = max(size for size in range(1, _BLOCK_ROWS + 1) if lookback % size == 0)

    def collect_block_tail(window: WindowSpec) -> dict[str, Column]:
        block = F.sort_array(
            F.collect_list(value).over(window.rowsBetween(-block_size, -1))
        )
        return {"_block": F.slice(block, 1, max_tail_size), "_size": F.size(block)}

    def merge_block_tails(window: WindowSpec) -> dict[str, Column]:
        """Merge the per-block tails, which together contain the window's lowest returns."""
        lags = range(0, lookback, block_size)
        blocks = F.array_compact(
            F.array(*(F.lag("_block", lag).over(window) for lag in lags))
        )
        n_window = sum(F.lag("_size", lag, 0).over(window) for lag in lags).cast(
            "bigint"
        )
        return {"_lowest": F.sort_array(F.flatten(blocks)), "n_window": n_window}

    tail = F.slice("_lowest", 1, F.ceil(F.col("n_window") / n_quantiles).cast("int"))
    risk = (
        returns.where(value.isNotNull())
        .rolling(collect_block_tail, preceding=block_size)
        .rolling(merge_block_tails, preceding=lookback - block_size)
        .where(F.col("n_window") >= min_periods)
        .with_columns(
            value_at_risk=0.0 - F.array_max(tail),
            expected_shortfall=F.aggregate(tail, F.lit(0.0), lambda acc, x: acc - x)
            / F.size(tail),
            is_breach=value < F.array_max(tail),
        )
        .drop("_block", "_lowest")
    )
    counts = (
        risk.running_sum("_breaches", F.col("is_breach").cast("int"))
        .numbered("_days")
        .rows
    )
    metric_cols = (
        "daily_return",
        "n_window",
        "value_at_risk",
        "expected_shortfall",
        "is_breach",
    )
    breach_rate = (F.col("_breaches") / F.col("_days")).alias("breach_rate")
    return counts.select(*returns.keys, "timestamp", *metric_cols, breach_rate)


def sharpe_rotation(
    returns: Panel, min_returns: int = 15, n_quantiles: int = 5
) -> DataFrame:
    """Backtest a monthly rotation into each class's top quantile by prior-month Sharpe ratio.

    A series is a candidate if it had at least ``min_returns`` returns and non-zero volatility in
    the prior month. Returns ``n_held``, ``n_bought``, the mean compounded return of the holdings
    and of all candidates, and ``wealth``, the cumulative value of one unit invested. Each asset
    class ends at the month of its latest return.
    """
    value = F.col("daily_return")
    month = F.col("month")
    sharpe = F.round(F.try_divide(F.avg(value), F.stddev_samp(value)), SCORE_PLACES)
    monthly_stats = materialize(
        returns.rows.where(value.isNotNull())
        .groupBy(*SERIES_KEY, truncate_to_month("timestamp").alias("month"))
        .agg(
            F.when(F.count("*") >= min_returns, sharpe).alias("score"),
            (F.product(1 + value) - 1).alias("earned"),
        )
    )
    window = Window.partitionBy(*SERIES_KEY).orderBy(month)
    holding_month = F.add_months(month, 1)
    next_row = F.lead(F.struct(month, "earned")).over(window)
    forward_return = F.when(next_row["month"] == holding_month, next_row["earned"])
    candidates = (
        with_group_aggregates(monthly_stats, ["type"], last_month=F.max(month))
        .withColumn("earning", F.zeroifnull(forward_return))
        .where(F.col("score").isNotNull() & (month < F.col("last_month")))
        .select(*SERIES_KEY, holding_month.alias("month"), "score", "earning")
    )

    score_panel = Panel.of(
        candidates, ["type", "month"], [0.0 - F.col("score"), "ticker"]
    )
    ranked = score_panel.numbered("place").with_totals(n_candidates=F.count("*")).rows
    is_held = F.col("place") <= F.ceil(F.col("n_candidates") / n_quantiles)
    held_until = F.lag(F.when(is_held, F.add_months(month, 1))).over(window)
    cumulative_window = Window.partitionBy("type").orderBy(month)
    return (
        ranked.withColumn("is_bought", is_held & ~held_until.eqNullSafe(month))
        .groupBy("type", "month")
        .agg(
            F.count_if(is_held).alias("n_held"),
            F.count_if("is_bought").alias("n_bought"),
            F.avg(F.when(is_held, F.col("earning"))).alias("portfolio_return"),
            F.avg("earning").alias("benchmark_return"),
        )
        .withColumn(
            "wealth", F.product(1 + F.col("portfolio_return")).over(cumulative_window)
        )
    )

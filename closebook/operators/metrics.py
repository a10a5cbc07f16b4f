"""Rolling warehouse metrics. Windows are row-based, may be partial, and ignore null returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.numeric import trend_label
from closebook.operators.panel import Panel, trailing_window
from closebook.operators.returns import staged_returns
from closebook.runtime import prepare_for_reuse
from closebook.schemas import SERIES_KEY

MONTH_ROWS = 20
WEEK_ROWS = 7

METRIC_COLUMNS = (
    "rolling_avg_mo",
    "weekly_avg_return",
    "rolling_volatility_mo",
    "trend",
    "daily_return",
    "sharpe_mo",
    "z_score_mo",
)
TICK_METRIC_COLUMNS = (
    "daily_return",
    "rolling_avg_mo",
    "rolling_volatility_mo",
    "sharpe_mo",
    "z_score_mo",
)


def with_metrics(
    returns: Panel, month_rows: int = MONTH_ROWS, week_rows: int = WEEK_ROWS
) -> Panel:
    """Add monthly and weekly mean returns, volatility, Sharpe ratio, z-score and trend."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        monthly_window = trailing_window(window, month_rows)
        return {
            "rolling_avg_mo": F.avg("daily_return").over(monthly_window),
            "weekly_avg_return": F.avg("daily_return").over(
                trailing_window(window, week_rows)
            ),
            "rolling_volatility_mo": F.stddev_samp("daily_return").over(monthly_window),
        }

    demeaned_return = F.col("daily_return") - F.col("rolling_avg_mo")
    return returns.rolling(
        build_window_columns, preceding=max(month_rows, week_rows) - 1
    ).with_columns(
        trend=trend_label("daily_return"),
        sharpe_mo=F.try_divide("rolling_avg_mo", "rolling_volatility_mo"),
        z_score_mo=F.try_divide(demeaned_return, "rolling_volatility_mo"),
    )


def rolling_metrics(
    returns: Panel, month_rows: int = MONTH_ROWS, week_rows: int = WEEK_ROWS
) -> DataFrame:
    """Build the metrics model: one row per series and day with a non-null monthly mean return."""
    metrics = with_metrics(returns, month_rows, week_rows).rows
    return metrics.where(F.col("rolling_avg_mo").isNotNull()).select(
        *returns.keys, "timestamp", *METRIC_COLUMNS
    )


def tick_metrics(returns: Panel, window_size: int = MONTH_ROWS) -> DataFrame:
    """Compute rolling metrics over tick-to-tick returns, dropping ticks with null volatility."""
    metrics = with_metrics(returns, window_size).rows.drop("weekly_avg_return", "trend")
    return metrics.where(F.col("rolling_volatility_mo").isNotNull())


def return_baselines(prices: DataFrame, window_size: int = MONTH_ROWS) -> DataFrame:
    """Compute the ``mean`` and standard ``deviation`` of each series' latest staged returns.

    Series with a zero or null deviation are excluded. Only the latest prices of a series are
    shuffled, because Spark applies the rank limit map-side.
    """
    latest_first = Window.partitionBy("ticker", "type").orderBy(F.desc("timestamp"))
    ranked = prices.select(
        *SERIES_KEY,
        "timestamp",
        "price",
        F.row_number().over(latest_first).alias("age"),
    )
    returns = staged_returns(
        prepare_for_reuse(ranked.where(F.col("age") <= window_size + 1))
    ).rows
    return (
        returns.where(F.col("age") <= window_size)
        .groupBy(*SERIES_KEY)
        .agg(
            F.avg("daily_return").alias("mean"),
            F.stddev_samp("daily_return").alias("deviation"),
        )
        .where(F.col("deviation") > 0)
    )

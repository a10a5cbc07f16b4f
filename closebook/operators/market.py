"""Cross-sectional analytics: performance rankings, top movers, breadth and market beta."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.numeric import clamp, relative_change, trend_label
from closebook.functions.temporal import truncate_to_month
from closebook.operators.metrics import MONTH_ROWS
from closebook.operators.panel import Panel, trailing_window
from closebook.runtime import materialize, prepare_for_reuse
from closebook.schemas import PRICE_KEY, SERIES_KEY


def monthly_performance(prices: Panel) -> DataFrame:
    """Compute each month's last close, month-over-month return and rank within the asset class.

    The return is null unless the previous calendar month has a close. Ties share a rank.
    """
    monthly_closes = (
        prices.rows.where(F.col("close").isNotNull())
        .groupBy(*SERIES_KEY, truncate_to_month("timestamp").alias("month"))
        .agg(
            F.count("*").alias("n_closes"),
            F.max_by("close", "timestamp").alias("last_close"),
        )
    )
    # Each series now has one row per month, which bounds the size of the window partitions.
    window = Window.partitionBy("ticker", "type").orderBy("month")
    is_consecutive = F.add_months(F.lag("month").over(window), 1) == F.col("month")
    change = F.when(
        is_consecutive, relative_change("last_close", F.lag("last_close").over(window))
    )
    returns = prepare_for_reuse(monthly_closes.withColumn("month_return", change))

    month_return = F.col("month_return")
    by_return = Panel.of(
        returns, ["type", "month"], [month_return.isNull(), -month_return, "ticker"]
    )
    is_new_rank = ~month_return.eqNullSafe(F.col("_better"))
    ranked = (
        by_return.with_previous("_better", "month_return")
        .numbered("_place")
        .running_max("_rank", F.when(is_new_rank, F.col("_place")))
    )
    rank = F.when(month_return.isNotNull(), F.col("_rank"))
    return ranked.rows.select(*returns.columns, rank.alias("return_rank"))


def top_movers(returns: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` gainers and losers per asset class and timestamp, with ticker tiebreak.

    Spark keeps only ``top_n`` rows per side in each map task before the shuffle.
    """
    side = F.when(F.col("daily_return") > 0, "gainer").otherwise("loser")
    window = Window.partitionBy("timestamp", "type", "side").orderBy(
        F.desc("move"), "ticker"
    )
    return (
        returns.where(F.col("daily_return") != 0)
        .withColumns({"side": side, "move": F.abs("daily_return")})
        .withColumn("position", F.row_number().over(window))
        .where(F.col("position") <= top_n)
        .withColumn("position", F.col("position").cast("bigint"))
        .select(
            "type", "timestamp", "side", "position", "ticker", "name", "daily_return"
        )
    )


def market_breadth(returns: DataFrame, by: str = "country") -> DataFrame:
    """Compute advances, declines, mean return and advance-decline line per group and timestamp."""
    trend = trend_label("daily_return")
    daily_stats = returns.groupBy(by, "timestamp").agg(
        *(
            F.count_if(trend == label).alias(f"n_{label}")
            for label in ("up", "down", "flat")
        ),
        F.avg("daily_return").alias("mean_return"),
    )
    net_advances = F.col("n_up") - F.col("n_down")
    return (
        Panel.of(prepare_for_reuse(daily_stats), [by])
        .running_sum("advance_decline", net_advances)
        .rows
    )


def rolling_market_beta(returns: Panel, window_size: int = MONTH_ROWS) -> DataFrame:
    """Compute each series' rolling beta and correlation against its asset class.

    ``market_return`` is the class's equal-weighted mean. Rows without a full window of
    ``window_size`` returns are dropped.
    """
    valid_returns = returns.where(F.col("daily_return").isNotNull())
    market_returns = valid_returns.rows.groupBy("type", "timestamp").agg(
        F.avg("daily_return").alias("market_return")
    )

    def compute_moments(window: WindowSpec) -> dict[str, Column]:
        frame = trailing_window(window, window_size)
        return {
            "n": F.count("*").over(frame),
            "covariance": F.covar_samp("daily_return", "market_return").over(frame),
            "own_variance": F.var_samp("daily_return").over(frame),
            "market_variance": F.var_samp("market_return").over(frame),
        }

    joined = valid_returns.with_lookup(
        materialize(market_returns), ["type", "timestamp"]
    )
    stddev_product = F.sqrt("own_variance") * F.sqrt("market_variance")
    return (
        joined.rolling(compute_moments, preceding=window_size - 1)
        .rows.where(F.col("n") == window_size)
        .select(
            *PRICE_KEY,
            "market_return",
            F.try_divide("covariance", "market_variance").alias("beta"),
            clamp(F.try_divide("covariance", stddev_product), -1.0, 1.0).alias(
                "correlation"
            ),
        )
    )

"""Risk metrics over long histories. Rolling values are null unless the window frame is full."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.numeric import relative_change
from closebook.operators.joins import lookup_join
from closebook.operators.metrics import WEEK_ROWS
from closebook.operators.panel import Panel, trailing_window
from closebook.runtime import materialize, prepare_for_reuse
from closebook.schemas import SERIES_KEY

ANALYTICS_COLUMNS = (
    "close",
    "daily_return",
    "rolling_avg",
    "rolling_volatility",
    "drawdown",
)

# Frames with identical returns can differ by floating-point error; rounding makes them tie.
VOLATILITY_PLACES = 12

# An EWMA block ends once the weight of its first return has decayed to this value.
MIN_BLOCK_DECAY = 1e-200


def aggregate_full_window(
    agg_fn: Callable[[str], Column], col_name: str, frame: WindowSpec, window_size: int
) -> Column:
    """Aggregate a column over ``frame``; null unless it has ``window_size`` non-null values."""
    return F.when(
        F.count(col_name).over(frame) == window_size, agg_fn(col_name).over(frame)
    )


def with_rolling_average(series: Panel, window_size: int = WEEK_ROWS) -> Panel:
    """Add ``rolling_avg``, the mean of the last ``window_size`` closes."""

    def average_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "rolling_avg": aggregate_full_window(
                F.avg, "close", trailing_window(window, window_size), window_size
            )
        }

    return series.rolling(average_columns, preceding=window_size - 1)


def with_volatility(returns: Panel, window_size: int = WEEK_ROWS) -> Panel:
    """Add ``rolling_volatility`` and each return's ``z_score`` over a trailing window."""

    def volatility_columns(window: WindowSpec) -> dict[str, Column]:
        frame = trailing_window(window, window_size)
        return {
            "rolling_volatility": aggregate_full_window(
                F.stddev_samp, "daily_return", frame, window_size
            ),
            "_excess": F.col("daily_return") - F.avg("daily_return").over(frame),
        }

    rolling_stats = returns.rolling(volatility_columns, preceding=window_size - 1)
    z_score = F.try_divide("_excess", "rolling_volatility")
    return rolling_stats.with_columns(z_score=z_score).drop("_excess")


def with_drawdown(series: Panel) -> Panel:
    """Add ``drawdown``, the relative change of the close from its running maximum."""
    with_peak = series.running_max("_peak", F.col("close"))
    return with_peak.with_columns(drawdown=relative_change("close", "_peak")).drop(
        "_peak"
    )


def price_analytics(returns: Panel, window_size: int = WEEK_ROWS) -> DataFrame:
    """Compute the daily close, return, rolling average, rolling volatility and drawdown."""
    metrics = with_drawdown(
        with_volatility(with_rolling_average(returns, window_size), window_size)
    )
    return metrics.rows.select(*returns.keys, "timestamp", *ANALYTICS_COLUMNS)


def sharpe_ratios(returns: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Compute each series' mean return / sample stddev; no risk-free rate, not annualised."""
    return (
        returns.where(F.col("daily_return").isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("n_returns"), _sharpe_ratio())
    )


def latest_risk(returns: Panel, window_size: int = WEEK_ROWS) -> DataFrame:
    """Return one row per series with its ``sharpe_ratio`` and risk metrics as of its latest day.

    Includes that day's ``timestamp``, ``daily_return`` and ``z_score``, plus ``last_volatility``
    and its percentile among the series' ``n_values`` volatilities. Ties use the average rank.
    """
    volatility = F.col("_volatility")
    last_volatility = F.col("last_volatility")
    with_last_volatility = (
        with_volatility(returns, window_size)
        .with_columns(_volatility=F.round("rolling_volatility", VOLATILITY_PLACES))
        .with_totals(last_volatility=F.max_by("_volatility", "timestamp"))
    )
    mean_rank = (
        F.count_if(volatility < last_volatility)
        + (F.count_if(volatility == last_volatility) + 1) / 2
    )
    percentile = F.when(
        last_volatility.isNotNull(), F.try_divide(100 * mean_rank, F.count(volatility))
    )
    return with_last_volatility.rows.groupBy(*returns.keys, last_volatility).agg(
        F.count(volatility).alias("n_values"),
        percentile.alias("volatility_pctile"),
        F.max("timestamp").alias("timestamp"),
        F.max_by("daily_return", "timestamp").alias("daily_return"),
        F.max_by("z_score", "timestamp").alias("z_score"),
        _sharpe_ratio(),
    )


def drawdown_episodes(series: Panel) -> DataFrame:
    """Return one row per drawdown episode in each series, using only positive closes.

    A row's peak is the latest preceding row with the highest close. An episode's drawdown rows and
    recovery row share a peak, so it is the grouping key. ``recovered_at`` is null until recovery.
    """
    positive_closes = series.where(F.col("close") > 0)
    with_peak = positive_closes.running_max(
        "_peak", F.struct("close", "timestamp"), inclusive=False
    )
    is_below_peak = F.col("close") < F.col("_peak.close")
    episodes = (
        with_peak.rows.groupBy(
            *reversed(series.keys),
            F.col("_peak.timestamp").alias("peak_at"),
            F.col("_peak.close").alias("peak_close"),
        )
        .agg(
            F.min(F.struct("close", "timestamp")).alias("trough"),
            F.count_if(is_below_peak).alias("n_rows"),
            F.max(F.when(~is_below_peak, F.col("timestamp"))).alias("recovered_at"),
        )
        .where(F.col("n_rows") > 0)
    )
    return episodes.select(
        *series.keys,
        "peak_at",
        "peak_close",
        F.col("trough.timestamp").alias("trough_at"),
        relative_change(F.col("trough.close"), "peak_close").alias("depth"),
        "n_rows",
        "recovered_at",
    )


def decayed_volatility(returns: Panel, decay: float = 0.94) -> DataFrame:
    """Compute exponentially weighted (EWMA) ``volatility`` for every non-null return.

    The variance is initialised to the first squared return and then follows
    ``decay * variance + (1 - decay) * return ** 2``. This recurrence unrolls to a cumulative sum of
    weighted squares, which a window function can compute. To keep the weights within the range of
    a double, the sum restarts for each block of rows, and the prior variance is carried in.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1.")
    block_size = math.ceil(math.log(MIN_BLOCK_DECAY, decay))
    numbered = returns.where(F.col("daily_return").isNotNull()).numbered("_number").rows

    row_index = F.col("_number") - 1
    position_in_block = row_index % block_size + 1
    decay_to_block_end = F.pow(decay, block_size - position_in_block)
    weight = F.when(row_index == 0, 1.0).otherwise(1 - decay)
    terms = numbered.select(
        *returns.keys,
        "timestamp",
        "daily_return",
        "_number",
        F.floor(row_index / block_size).alias("_block"),
        (weight * F.col("daily_return") ** 2 * decay_to_block_end).alias("_term"),
    )

    block_window = Window.partitionBy(*reversed(returns.keys), "_block").orderBy(
        "_number"
    )
    cumulative_frame = block_window.rowsBetween(Window.unboundedPreceding, 0)
    variance = F.sum("_term").over(cumulative_frame) / decay_to_block_end
    if returns.longest > block_size:
        terms = materialize(terms)
        carry_in = _carry_in_variance(terms, returns.keys, decay**block_size)
        terms = lookup_join(
            terms, prepare_for_reuse(carry_in), [*returns.keys, "_block"]
        )
        variance += F.zeroifnull("_inherited") * F.pow(decay, position_in_block)
    return terms.select(
        *returns.keys, "timestamp", "daily_return", F.sqrt(variance).alias("volatility")
    )


def _sharpe_ratio() -> Column:
    return F.try_divide(F.avg("daily_return"), F.stddev_samp("daily_return")).alias(
        "sharpe_ratio"
    )


def _carry_in_variance(
    terms: DataFrame, keys: Sequence[str], block_decay: float
) -> DataFrame:
    """Compute the variance carried into each block.

    Only the two preceding blocks contribute. Older ones are scaled by ``block_decay`` at least
    twice, which underflows to 0 in double precision.
    """
    carry_factors = F.posexplode(F.array(F.lit(1.0), F.lit(block_decay))).alias(
        "_between", "_fade"
    )
    return (
        terms.groupBy(*keys, "_block")
        .agg(F.sum("_term").alias("_total"))
        .select("*", carry_factors)
        .groupBy(*keys, (F.col("_block") + F.col("_between") + 1).alias("_block"))
        .agg(F.sum(F.col("_total") * F.col("_fade")).alias("_inherited"))
    )

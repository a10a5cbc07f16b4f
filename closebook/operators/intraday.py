"""Flag bad prints in a high-frequency tick feed and compute daily volatility from valid ticks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.numeric import finite
from closebook.operators.joins import stack
from closebook.operators.panel import Panel

NEIGHBOURS = 5
BAD_PRINT_SCORE = 10.0
# Minimum price increment. A deviation of one increment may be due to rounding alone.
PRICE_STEP = 0.01

# Floor on relative price changes, which keeps the noise estimate positive for a stale feed.
_MIN_CHANGE = 1e-4


def validate_ticks(ticks: DataFrame, threshold: float = BAD_PRINT_SCORE) -> DataFrame:
    """Return every tick with its ``score`` and ``verdict``: ok, bad_print, resent or unusable.

    Each tick is compared with the medians of the five preceding and five following ticks. A real
    price move persists and so matches one of them, which is why only the smaller deviation is used.
    The score is that deviation divided by the ticker's typical price change. Using medians of five
    also detects two consecutive bad prints.
    """
    output_cols = ("row_id", "ticker", "timestamp", "price")
    unusable = ticks.where(~_is_usable()).select(
        *output_cols, F.lit("unusable").alias("verdict")
    )
    return stack(
        [
            _score_ticks(ticks, threshold).rows.select(
                *output_cols, "score", "verdict"
            ),
            unusable,
        ]
    )


def realized_volatility(
    ticks: DataFrame, threshold: float = BAD_PRINT_SCORE
) -> DataFrame:
    """Compute intraday volatility per ticker and ``day`` from the ticks that pass validation.

    ``realized_volatility`` is the square root of the sum of squared log returns. Microstructure
    noise inflates it, and ``denoised_volatility`` corrects for that (Zhou, 1996). ``jump_share`` is
    the fraction of the variance due to jumps (Barndorff-Nielsen and Shephard, 2004).
    """
    day = F.col("timestamp").cast("date")
    change = F.col("change")

    def compute_log_return(window: WindowSpec) -> dict[str, Column]:
        is_same_day = F.lag(day).over(window) == day
        return {
            "change": F.when(
                is_same_day, F.log(F.col("price") / F.lag("price").over(window))
            )
        }

    valid_ticks = _score_ticks(ticks, threshold).where(F.col("verdict") == "ok")
    changes = (
        valid_ticks.rolling(compute_log_return, preceding=1)
        .with_previous("change_before", "change")
        .rows
    )
    variance = F.sum(change * change)
    lag_product = change * F.col("change_before")
    denoised_variance = variance + 2 * F.sum(lag_product)
    jump_share = 1 - F.try_divide(math.pi / 2 * F.sum(F.abs(lag_product)), variance)
    return changes.groupBy("ticker", day.alias("day")).agg(
        F.count("*").alias("n_ticks"),
        F.sqrt(variance).alias("realized_volatility"),
        F.sqrt(_clip_at_zero(denoised_variance)).alias("denoised_volatility"),
        _clip_at_zero(jump_share).alias("jump_share"),
    )


def _is_usable() -> Column:
    is_complete = (
        (F.col("ticker") != "") & F.col("timestamp").isNotNull() & (finite("price") > 0)
    )
    return is_complete.eqNullSafe(True)


def _score_ticks(ticks: DataFrame, threshold: float) -> Panel:
    price = F.col("price")
    tick = F.struct("timestamp", "price")
    deduped_price = F.when(~F.col("is_resent"), price)

    def compare_to_previous(window: WindowSpec) -> dict[str, Column]:
        return {
            "is_resent": tick.eqNullSafe(F.lag(tick).over(window)),
            "move": F.abs(F.log(price / F.lag(price).over(window))),
        }

    def collect_neighbours(window: WindowSpec) -> dict[str, Column]:
        frames = {"before": (-NEIGHBOURS, -1), "after": (1, NEIGHBOURS)}
        return {
            side: F.sort_array(
                F.collect_list(deduped_price).over(window.rowsBetween(*frame))
            )
            for side, frame in frames.items()
        }

    def compute_deviation(side: str) -> Column:
        median = F.get(side, (F.size(side) / 2).cast("int"))
        return _clip_at_zero(F.abs(price - median) - PRICE_STEP) / F.least(
            price, median
        )

    # Estimate noise with a geometric mean: unlike a standard deviation, it is robust to bad prints.
    log_move = F.when(~F.col("is_resent"), F.log(F.col("move") + _MIN_CHANGE))
    verdict = F.when(F.col("is_resent"), "resent").when(
        F.col("score") > threshold, "bad_print"
    )
    usable = ticks.where(_is_usable()).select("row_id", "ticker", "timestamp", "price")
    return (
        Panel.of(usable, ["ticker"], ["timestamp", "price", "row_id"])
        .rolling(compare_to_previous, preceding=1)
        .rolling(collect_neighbours, preceding=NEIGHBOURS, following=NEIGHBOURS)
        .with_columns(
            gap=F.least(compute_deviation("before"), compute_deviation("after"))
        )
        .drop("before", "after")
        .with_totals(log_noise=F.avg(log_move))
        .with_columns(score=F.col("gap") / F.exp("log_noise"))
        .with_columns(verdict=verdict.otherwise("ok"))
    )


def _clip_at_zero(value: Column) -> Column:
    return F.when(value < 0, 0.0).otherwise(value)

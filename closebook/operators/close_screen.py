"""Detect errors in stored daily closes that pass a range check but distort returns."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.numeric import finite
from closebook.operators.joins import stack
from closebook.operators.panel import Panel
from closebook.schemas import PRICE_KEY

STALE_CLOSES = 5
# Allowed deviation from an exact power of ten, in log10 units, to account for real price moves.
DECIMAL_SHIFT_TOLERANCE = 0.1

_NEIGHBOURS = 3


def validate_closes(prices: DataFrame, stale_closes: int = STALE_CLOSES) -> DataFrame:
    """Return every close with its ``verdict`` and, where available, the ``clean_price`` to use.

    Non-finite closes are ``missing`` and zero closes are ``zero``; the other rules skip both. A
    ``decimal_slip`` differs from the preceding and following closes by the same power of ten, so a
    permanent unit change is not flagged. At either end of a series, only the available side is
    used. In a run of at least ``stale_closes`` equal closes, all but the first are ``stale``. All
    other closes are ``ok``.
    """
    if stale_closes < 2:
        raise ValueError("A frozen price takes at least two closes.")
    price = F.col("price")
    log_price = F.log10(F.abs(price))
    is_valid = (finite(price) != 0).eqNullSafe(True)

    def collect_neighbours(window: WindowSpec) -> dict[str, Column]:
        def collect(offset_fn) -> Column:
            return F.array(
                *(offset_fn(log_price, n + 1).over(window) for n in range(_NEIGHBOURS))
            )

        repeats = (
            price == F.lag(price, n).over(window) for n in range(1, stale_closes)
        )
        return {
            "before": collect(F.lag),
            "after": collect(F.lead),
            "is_frozen": reduce(and_, repeats),
        }

    def flag_stale(window: WindowSpec) -> dict[str, Column]:
        return {
            "is_stale": F.bool_or("is_frozen").over(
                window.rowsBetween(0, stale_closes - 2)
            )
        }

    shift = F.col("slip")
    verdict = (
        F.when(shift != 0, "decimal_slip")
        .when(F.col("is_stale"), "stale")
        .otherwise("ok")
    )
    clean_price = F.when(verdict != "stale", price / F.pow(F.lit(10.0), shift))
    closes = prices.select(*PRICE_KEY, "price")
    validated = (
        Panel.of(closes.where(is_valid))
        .rolling(
            collect_neighbours,
            preceding=max(_NEIGHBOURS, stale_closes - 1),
            following=_NEIGHBOURS,
        )
        .with_columns(
            slip=_detect_decimal_shift(log_price, F.col("before"), F.col("after"))
        )
        .drop("before", "after")
        .rolling(flag_stale, following=stale_closes - 2)
        .rows.select(
            *closes.columns, verdict.alias("verdict"), clean_price.alias("clean_price")
        )
    )
    invalid_reason = F.when(price == 0, "zero").otherwise("missing")
    return stack(
        [validated, closes.where(~is_valid).withColumn("verdict", invalid_reason)]
    )


def _detect_decimal_shift(log_price: Column, *sides: Column) -> Column:
    """Return the number of places the decimal point shifted, or 0 if no shift is detected.

    Each side is an array of neighbouring log prices, nearest first. A full side uses its median as
    the reference, and a partial side uses its nearest close. At least one side must be full.
    """
    full_flags = [side[_NEIGHBOURS - 1].isNotNull() for side in sides]

    def estimate_shift(side: Column, is_full: Column) -> Column:
        diff = log_price - F.when(
            is_full, F.sort_array(side)[_NEIGHBOURS // 2]
        ).otherwise(side[0])
        return F.round(diff) * (
            F.abs(diff - F.round(diff)) <= DECIMAL_SHIFT_TOLERANCE
        ).cast("int")

    shifts = list(map(estimate_shift, sides, full_flags))
    is_consistent = F.greatest(*full_flags) & (F.least(*shifts) == F.greatest(*shifts))
    return F.when(is_consistent, F.coalesce(*shifts)).otherwise(0.0)

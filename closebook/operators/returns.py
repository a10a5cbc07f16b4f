"""Compute return panels from the three kinds of price table.

They intentionally differ in how they handle a return that cannot be computed:

* stored daily prices (warehouse) default to 0, so short window frames always have a mean;
* long histories (analytics) and ticks leave it null.

A previous price of 0 always yields null, and values are never forward-filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.columns import nulls_last
from closebook.functions.numeric import finite, relative_change
from closebook.operators.panel import Panel
from closebook.schemas import SERIES_KEY

# An absolute daily return above this threshold is treated as a data error.
MAX_PLAUSIBLE_RETURN = 0.5


def price_returns(prices: DataFrame, keys: Sequence[str] = SERIES_KEY) -> Panel:
    """Add ``prev_price`` and ``daily_return``; the return is null if either price is null."""
    return _with_price_change(Panel.of(prices, keys))


def staged_returns(prices: DataFrame, keys: Sequence[str] = SERIES_KEY) -> Panel:
    """Compute warehouse returns: like :func:`price_returns`, but 0 if either price is null."""
    has_both_prices = F.col("price").isNotNull() & F.col("prev_price").isNotNull()
    filled_return = F.when(has_both_prices, F.col("daily_return")).otherwise(0.0)
    return price_returns(prices, keys).with_columns(daily_return=filled_return)


def tick_returns(ticks: DataFrame, tiebreak_cols: Sequence[str] = ("row_id",)) -> Panel:
    """Overwrite the producer's ``daily_return`` with the relative change from the previous tick.

    Each ticker's ticks are ordered by timestamp string, with ties broken by insertion order.
    """
    series = Panel.of(ticks, ["ticker"], [*nulls_last("timestamp"), *tiebreak_cols])
    return _with_price_change(series).drop("prev_price")


def clean_price_history(
    history: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    tiebreak_cols: Sequence[str] = ("row_id",),
) -> Panel:
    """Clean an unvalidated price history, replacing non-finite ``close`` values with null.

    Drops rows with a null ticker or timestamp and deduplicates days, keeping the first row stored.
    """
    valid_rows = history.where(
        F.col("ticker").isNotNull() & F.col("timestamp").isNotNull()
    )
    series = Panel.of(valid_rows, keys).first_of_ties(*tiebreak_cols)
    return series.with_columns(close=finite("close"))


def close_returns(series: Panel) -> Panel:
    """Add ``daily_return``, computed as the close divided by the previous close, minus 1."""
    return (
        series.with_previous("_previous_close", "close")
        .with_columns(daily_return=F.try_divide("close", "_previous_close") - 1)
        .drop("_previous_close")
    )


def is_plausible(max_abs_return: float = MAX_PLAUSIBLE_RETURN) -> Column:
    """Return a predicate matching non-null ``daily_return`` values within ``max_abs_return``."""
    return F.abs("daily_return") <= max_abs_return


def nullify_implausible_returns(
    returns: Panel, max_abs_return: float = MAX_PLAUSIBLE_RETURN
) -> Panel:
    """Set implausible returns to null without dropping their rows."""
    return returns.with_columns(
        daily_return=F.when(is_plausible(max_abs_return), F.col("daily_return"))
    )


def _with_price_change(prices: Panel) -> Panel:
    return (
        prices.with_columns(price=finite("price"))
        .with_previous("prev_price", "price")
        .with_columns(daily_return=relative_change("price", "prev_price"))
    )

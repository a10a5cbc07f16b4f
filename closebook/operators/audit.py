"""Audits of stored prices against the trading calendar, and of ticks against stored closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.numeric import finite, relative_change
from closebook.functions.temporal import parse_tick_time
from closebook.operators.joins import lookup_join, stack
from closebook.operators.panel import Panel
from closebook.runtime import prepare_for_reuse
from closebook.schemas import PRICE_KEY, SERIES_KEY

_SATURDAY = 5


def missing_trading_days(
    prices: DataFrame, catalog: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Return the non-holiday weekdays in each series' date range that have no finite price.

    ``has_row`` distinguishes an invalid price from a missing row. Each row is exploded into the
    dates up to the next row, which avoids cross joining the series with a calendar.
    """
    day = F.col("timestamp").cast("date")
    missing_date = F.col("missing_date")
    df = Panel.of(prices.select(*PRICE_KEY, "price")).with_next("next_day", day).rows
    date_range = F.sequence(day, F.greatest(day, F.date_sub("next_day", 1)))
    is_row_date = missing_date == day
    unpriced_days = (
        df.withColumn("missing_date", F.explode(date_range))
        .where(F.weekday(missing_date) < _SATURDAY)
        .groupBy(*SERIES_KEY, "missing_date")
        .agg(
            F.bool_or(is_row_date).alias("has_row"),
            F.bool_or(is_row_date & finite("price").isNotNull()).alias("has_price"),
        )
        .where(~F.col("has_price"))
    )
    holidays = exchanges.select(
        "exchange_id", F.explode("holidays").alias("missing_date")
    )
    return (
        unpriced_days.join(catalog.select("ticker", "exchange_id"), "ticker", "left")
        .join(holidays, ["exchange_id", "missing_date"], "left_anti")
        .select(*SERIES_KEY, "missing_date", "has_row")
    )


def with_previous_close(ticks: DataFrame, prices: DataFrame) -> DataFrame:
    """As-of join each tick to the latest finite close of its series dated before its ``day``.

    Adds ``prev_close`` and ``close_timestamp``. Both sides are first aggregated to one row per
    series and day, so the window size is bounded by the number of days, regardless of tick volume.
    """
    join_keys = [*SERIES_KEY, "day"]
    closes = prices.where(finite("price").isNotNull()).select(
        *PRICE_KEY, "price", F.col("timestamp").cast("date").alias("day")
    )
    tick_keys = ticks.select(*join_keys, F.lit(True).alias("is_asked"))
    daily = (
        stack([closes, tick_keys])
        .groupBy(*join_keys)
        .agg(
            F.max("timestamp").alias("timestamp"),
            F.max_by("price", "timestamp").alias("price"),
            F.bool_or("is_asked").alias("is_asked"),
        )
    )
    series_window = Window.partitionBy("ticker", "type").orderBy("day")
    prior_days = series_window.rowsBetween(Window.unboundedPreceding, -1)
    lookup = daily.select(
        *join_keys,
        "is_asked",
        F.last("timestamp", ignorenulls=True).over(prior_days).alias("close_timestamp"),
        F.last("price", ignorenulls=True).over(prior_days).alias("prev_close"),
    )
    return lookup_join(
        ticks, prepare_for_reuse(lookup.where("is_asked").drop("is_asked")), join_keys
    )


def reconcile_tick_returns(
    ticks: DataFrame, prices: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare each dated tick's reported return with the one implied by the previous close."""
    dated_ticks = ticks.withColumn("day", parse_tick_time("timestamp").cast("date"))
    implied_return = relative_change(finite("price"), "prev_close")
    return with_previous_close(
        dated_ticks.where(F.col("day").isNotNull()), prices
    ).select(
        "row_id",
        "ticker",
        "close_timestamp",
        "prev_close",
        implied_return.alias("implied_return"),
        (F.abs(finite("daily_return") - finite(implied_return)) > tolerance).alias(
            "is_mismatch"
        ),
    )

"""Detect and rank anomalous ticks among those that pass the static range checks.

Each tick's price and the previous close implied by its return are compared with two references:
neighbouring ticks and the stored close. The smaller deviation is used because a reference can also
be wrong. A baseline deviation is estimated for each ticker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.numeric import finite, relative_change
from closebook.functions.temporal import parse_tick_time
from closebook.operators.audit import with_previous_close
from closebook.operators.joins import with_group_aggregates
from closebook.operators.panel import Panel
from closebook.operators.returns import MAX_PLAUSIBLE_RETURN, is_plausible
from closebook.runtime import materialize, prepare_for_reuse

NEIGHBOURS = 3
SUSPECT_SCORE = 5.0

# The baseline is the 90th percentile deviation, with a floor to allow for rounding noise.
_NORMAL_QUANTILE = 0.9
_MIN_NORMAL_GAP = 1e-3
# Weight of the global baseline in pseudo-observations. Stabilises tickers with few ticks.
_PRIOR_STRENGTH = 10

_SCORED_FIELDS = ("price", "return")
_TICK_COLUMNS = ("row_id", "ticker", "timestamp", "price", "daily_return")
_MONDAY = 0


def score_suspect_ticks(
    ticks_df: DataFrame, prices_df: DataFrame, threshold: float = SUSPECT_SCORE
) -> DataFrame:
    """Score ticks that have a ticker, timestamp and price, and a missing or in-range return.

    ``score`` is the larger of the price and return deviations, each divided by its baseline for the
    ticker. ``reason`` identifies the cause: ``price`` or ``return``. Ticks scoring above
    ``threshold`` are flagged ``is_suspect`` and get a 1-based ``suspect_rank`` by descending score.
    """
    deviations_df = materialize(_compute_deviations(ticks_df, prices_df))
    quantiles = {
        field: F.percentile_approx(f"{field}_gap", _NORMAL_QUANTILE, 1000)
        for field in _SCORED_FIELDS
    }
    global_baselines = dict(
        zip(
            _SCORED_FIELDS,
            deviations_df.agg(*map(F.zeroifnull, quantiles.values())).first(),
        )
    )

    def estimate_baseline(field: str) -> Column:
        count = F.count(f"{field}_gap")
        weighted_sum = (
            count * F.zeroifnull(quantiles[field])
            + _PRIOR_STRENGTH * global_baselines[field]
        )
        return F.greatest(
            weighted_sum / (count + _PRIOR_STRENGTH), F.lit(_MIN_NORMAL_GAP)
        )

    baseline_aggs = {
        f"normal_{field}": estimate_baseline(field) for field in _SCORED_FIELDS
    }
    with_baselines_df = with_group_aggregates(
        deviations_df, ["ticker"], **baseline_aggs
    )
    price_score = F.zeroifnull("price_gap") / F.col("normal_price")
    return_score = F.zeroifnull("return_gap") / F.col("normal_return")
    score = F.greatest(price_score, return_score)
    # A bad price also distorts the implied close, so price takes precedence as the reason.
    is_price_reason = (price_score > threshold) | (price_score >= return_score)
    scored_df = with_baselines_df.select(
        *_TICK_COLUMNS,
        "expected_price",
        score.alias("score"),
        F.when(is_price_reason, "price").otherwise("return").alias("reason"),
        (score > threshold).alias("is_suspect"),
    )
    suspect_panel = Panel.of(
        materialize(scored_df.where("is_suspect")), [], [-F.col("score"), "row_id"]
    )
    ranks_df = suspect_panel.numbered("suspect_rank").rows.select(
        "row_id", "suspect_rank"
    )
    return scored_df.join(ranks_df, "row_id", "left")


def _compute_deviations(ticks_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    parsed_df = ticks_df.withColumns(
        {
            "timestamp": parse_tick_time("timestamp"),
            "price": finite("price"),
            "daily_return": F.nanvl("daily_return", F.lit(None)),
        }
    )
    valid_df = parsed_df.dropna(subset=["timestamp", "price"]).where(
        (F.trim("ticker") != "") & (is_plausible() | F.col("daily_return").isNull())
    )
    with_day_df = valid_df.withColumn("day", F.col("timestamp").cast("date"))
    with_close_df = with_previous_close(with_day_df, prices_df)
    price = F.col("price")
    implied_close = F.col("price") / (1 + F.col("daily_return"))
    tick_list = F.collect_list(F.struct("day", "price", implied_close.alias("close")))

    def collect_neighbours(series: WindowSpec) -> dict[str, Column]:
        preceding = series.rowsBetween(-NEIGHBOURS, -1)
        following = series.rowsBetween(1, NEIGHBOURS)
        return {"near": F.concat(tick_list.over(preceding), tick_list.over(following))}

    def is_same_day_with_close(neighbour: Column) -> Column:
        return (neighbour["day"] == F.col("day")) & neighbour["close"].isNotNull()

    tick_panel = Panel.of(
        prepare_for_reuse(with_close_df), ["ticker"], ["timestamp", "row_id"]
    )
    with_neighbours_df = tick_panel.rolling(
        collect_neighbours, preceding=NEIGHBOURS, following=NEIGHBOURS
    ).rows
    median_price = _array_median(F.col("near.price"))
    median_close = _array_median(F.filter("near", is_same_day_with_close)["close"])
    stored_close = _validated_close(median_price)
    return with_neighbours_df.select(
        *_TICK_COLUMNS,
        F.coalesce(median_price, stored_close).alias("expected_price"),
        _gap(price, median_price, stored_close).alias("price_gap"),
        _gap(implied_close, median_close, stored_close).alias("return_gap"),
    )


def _validated_close(median_price: Column) -> Column:
    """Return the stored close, or null if stale from a data gap or too far from nearby ticks."""
    max_age_days = F.when(F.weekday("day") == _MONDAY, 3).otherwise(1)
    is_fresh = F.datediff("day", "close_timestamp") <= max_age_days
    deviation = F.zeroifnull(relative_change("prev_close", median_price))
    return F.when(
        is_fresh & (F.abs(deviation) <= MAX_PLAUSIBLE_RETURN), F.col("prev_close")
    )


def _array_median(values: Column) -> Column:
    return F.get(F.sort_array(values), F.floor(F.size(values) / 2).cast("int"))


def _gap(value: Column, *references: Column) -> Column:
    """Return the smallest symmetric relative difference between ``value`` and any reference."""
    deviations = [
        F.try_divide(2 * F.abs(value - ref), F.abs(value) + F.abs(ref))
        for ref in references
    ]
    return F.least(*deviations)

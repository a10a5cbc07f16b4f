"""Find highly correlated pairs with locality-sensitive hashing (LSH) instead of comparing all pairs.

Two series may overlap for only a short part of a long history, so the history is split into sliding
windows, and each series is hashed once per window in which it has returns. Correlation is the
cosine similarity of centred returns, so the hash uses signed random projections (Charikar, 2002).
Series that collide in a cell and are similar over its window and the surrounding days become
candidates, which are then verified over all their shared days. Series with no window in common are
never compared.

More series require longer hashes and more tables. To limit shuffle volume, hashing has two levels:
Spark partitions windows into buckets by a few short hashes, and each task hashes its bucket into
cells (sub-buckets) locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.numeric import clamp
from closebook.operators.correlation import (
    PAIR_KEY,
    TileSize,
    assign_tiles,
    normalize_pair_order,
    densify_cells,
)
from closebook.operators.joins import lookup_join, with_group_aggregates
from closebook.operators.kernels import (
    LshParams,
    WindowTest,
    find_tile_candidates,
    hash_windows,
)
from closebook.operators.matrix import assign_time_slots
from closebook.operators.panel import Panel
from closebook.runtime import materialize
from closebook.schemas import SERIES_KEY

SERIES_PER_CELL = 256
# Maximum windows per block of a bucket; 38 MB at the default window length.
SERIES_PER_BUCKET = 131_072

# Hash bits used to partition windows. More are used only if a bucket would be too large for a task.
_BUCKET_BITS = 4
# How far a pair's correlation in one window may fall below its correlation over all shared days.
_WINDOW_TOLERANCE = 0.05
# Half-precision rounding may underestimate a pair's correlation by this much.
_ROUNDING_TOLERANCE = 0.02
# Series are packed into periods of this many steps, bounding row size for any history length.
_STEPS_PER_PERIOD = 32
_PAIRS_SCHEMA = "type string, ticker_a string, ticker_b string"


def approx_correlated_pairs(
    returns: Panel,
    min_correlation: float = 0.8,
    min_shared: int = 60,
    miss_rate: float = 0.01,
    cell_series: int = SERIES_PER_CELL,
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Find pairs in each asset class that meet both ``min_correlation`` and ``min_shared``.

    There are no false positives, and the reported statistics are exact. LSH is tuned for the worst
    case: a pair exactly at both thresholds, with the least favourable spread of shared timestamps,
    is missed with probability of about ``miss_rate``. Increasing ``cell_series`` gives larger cells
    and fewer hash tables.
    """
    test = build_window_test(min_correlation, min_shared)
    periods = _pack_returns_by_period(returns, min_shared)
    candidates = find_candidate_pairs(
        _windows(periods, test), test, miss_rate, cell_series, tile
    )
    return _verify_candidates(materialize(candidates), periods).where(
        (F.col("n_shared") >= min_shared) & (F.col("correlation") >= min_correlation)
    )


def build_window_test(min_correlation: float, min_shared: int) -> WindowTest:
    """Build a window test such that any ``min_shared`` consecutive days contain a full window."""
    step = _window_step(min_shared)
    min_cosine = min_correlation - _WINDOW_TOLERANCE
    min_context = min_cosine - _WINDOW_TOLERANCE
    min_overall = min_correlation - _ROUNDING_TOLERANCE
    return WindowTest(4 * step, step, min_shared, min_cosine, min_context, min_overall)


def find_candidate_pairs(
    windows: DataFrame,
    test: WindowTest,
    miss_rate: float,
    cell_series: int,
    tile: TileSize,
    series_per_bucket: int = SERIES_PER_BUCKET,
) -> DataFrame:
    """Return pairs that collide in an LSH cell for some window and pass ``test`` on that window."""
    max_series = (
        windows.groupBy("type", "window").count().agg(F.max("count")).first()[0] or 0
    )
    outer_lsh, inner_lsh = choose_lsh_params(
        test, max_series, miss_rate, cell_series, series_per_bucket
    )
    hash_col_types = {
        "is_whole": "boolean",
        "scopes": "array<bigint>",
        "shape": "binary",
    }
    hash_cols = {
        name: F.lit(None).cast(dtype) for name, dtype in hash_col_types.items()
    }
    schema = windows.drop("n_returns", "mean", "values").withColumns(hash_cols).schema
    hash_fn = partial(hash_windows, test=test, hashing=outer_lsh)
    hashed = materialize(windows.mapInArrow(hash_fn, schema))
    bucketed = hashed.withColumn("scope", F.explode("scopes")).drop("scopes")

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_tile_candidates(
            pa.Table.from_batches(batches), test, inner_lsh, tile_width
        )

    # Split skewed buckets into blocks so that no task holds more than one tile of a bucket.
    bucket_key = ["type", "window", "scope"]
    tile_width = tile.series
    with_block_count = with_group_aggregates(
        bucketed, bucket_key, blocks=F.ceil(F.count("*") / series_per_bucket)
    )
    tiles = assign_tiles(with_block_count, F.col("blocks")).drop(
        "blocks", "other_block"
    )
    return normalize_pair_order(
        tiles.groupBy(*bucket_key, "tile").applyInArrow(compare_tile, _PAIRS_SCHEMA)
    ).distinct()


def choose_lsh_params(
    test: WindowTest,
    n_series: int,
    miss_rate: float,
    cell_series: int = SERIES_PER_CELL,
    series_per_bucket: int = SERIES_PER_BUCKET,
) -> tuple[LshParams, LshParams]:
    """Choose outer (bucket) and inner (cell) LSH parameters for a combined ``miss_rate``."""
    total_bits = math.ceil(math.log2(2 + n_series / cell_series))
    outer_bits = max(
        _BUCKET_BITS, math.ceil(math.log2(1 + 2 * n_series / series_per_bucket))
    )
    if total_bits <= outer_bits:
        return (
            LshParams(total_bits, required_hash_tables(test, total_bits, miss_rate)),
            LshParams(),
        )
    # One extra table compensates for pairs that collide in a bucket but in none of its cells.
    outer_tables = required_hash_tables(test, outer_bits, miss_rate) + 1
    inner_options = (
        LshParams(total_bits - outer_bits, n_tables) for n_tables in count(1)
    )
    inner_lsh = next(
        params
        for params in inner_options
        if required_hash_tables(test, outer_bits, miss_rate, params) <= outer_tables
    )
    return LshParams(outer_bits, outer_tables), inner_lsh


def required_hash_tables(
    test: WindowTest, bits: int, miss_rate: float, inner_lsh: LshParams = LshParams()
) -> int:
    """Return the table count needed for a pair with the minimum shared days, however sparse.

    Days present in only one series lower a window's cosine similarity. However, sparser shared days
    span more windows, and each window is another chance to collide. A pair that collides in an
    outer table must also collide in one of that table's ``inner_lsh`` tables.
    """

    def log_miss_probability(density: float) -> float:
        span, log_prob = test.min_shared / density, 0.0
        for start in range(test.step // 2 - test.length, math.ceil(span), test.step):
            n_shared = density * (min(start + test.length, span) - max(start, 0))
            cosine = test.min_cosine * 2 * n_shared / (test.length + n_shared)
            p_same_sign = 1 - math.acos(cosine) / math.pi
            p_collision = p_same_sign**bits * (
                1 - (1 - p_same_sign**inner_lsh.bits) ** inner_lsh.tables
            )
            log_prob += (
                math.log1p(-p_collision) if n_shared >= test.least_shared(span) else 0
            )
        return log_prob

    return math.ceil(
        math.log(miss_rate)
        / max(log_miss_probability(0.8**power) for power in range(20))
    )


def _window_step(min_shared: int) -> int:
    return max(min_shared // 5, 1)


def _pack_returns_by_period(returns: Panel, min_shared: int) -> DataFrame:
    """Pack each series with enough returns and nonzero variance into one row per ``period``.

    ``values`` holds the returns indexed by slot, padded to whole steps, with NaN where missing.
    """
    value = F.col("daily_return")
    slot = F.col("slot")
    step = _window_step(min_shared)
    slots = with_group_aggregates(
        assign_time_slots(returns.source), ["type"], n_slots=F.count("*")
    )
    non_null_returns = returns.where(value.isNotNull())
    with_slots = non_null_returns.with_lookup(materialize(slots), ["type", "timestamp"])
    aggs = dict(
        n_returns=F.count(value), mean=F.avg(value), first=F.min(slot), last=F.max(slot)
    )
    with_stats = with_slots.with_totals(**aggs, deviation=F.stddev_samp(value))
    eligible = with_stats.rows.where(
        (F.col("n_returns") >= min_shared) & (F.col("deviation") > 0)
    )

    period_length = _STEPS_PER_PERIOD * step
    n_steps = F.ceil(F.col("n_slots") / step)
    period = F.floor(slot / period_length)
    cell = F.struct(
        (slot % period_length + 1).alias("slot"), value.cast("double").alias("value")
    )
    periods = eligible.groupBy("ticker", "type", period.alias("period")).agg(
        *(F.first(name).alias(name) for name in aggs),
        F.first(n_steps).alias("n_steps"),
        F.sort_array(F.collect_list(cell)).alias("cells"),
    )
    width = F.least(
        F.lit(period_length), F.col("n_steps") * step - F.col("period") * period_length
    )
    return materialize(periods.withColumn("values", densify_cells(width)).drop("cells"))


def _windows(periods: DataFrame, test: WindowTest) -> DataFrame:
    """Return one row per series and non-empty window, with NaN for missing ``values``.

    Windows wrap around the ends of the calendar, because truncated windows would be short enough
    for many unrelated series to match by chance. Some false positives remain, and their count is
    quadratic in the number of series. To filter them out, ``values`` includes context: the window's
    own slots come first, then the following slots, then the preceding ones.

    The steps needed by a period's windows are collected once and only then expanded into windows,
    so the overlap between windows is never shuffled or sorted.
    """
    step = F.col("step")
    window = F.col("window")
    n_steps = F.col("n_steps")
    series_cols = [*SERIES_KEY, "first", "last", "n_returns", "mean"]
    step_starts = F.sequence(F.lit(1), F.size("values"), F.lit(test.step))
    steps = (
        periods.select("*", F.posexplode(step_starts).alias("number", "start"))
        .withColumn("step", F.col("period") * _STEPS_PER_PERIOD + F.col("number"))
        .withColumn("piece", F.slice("values", "start", test.step))
        .where(~F.isnan(F.array_min("piece")))
    )

    def get_window_ids(offsets: range) -> list[Column]:
        return [F.pmod(step - offset, n_steps) for offset in offsets]

    def get_period(window: Column) -> Column:
        return F.floor(window / _STEPS_PER_PERIOD)

    def get_segment(index: int) -> Column:
        span = F.greatest(F.least(n_steps, F.lit(n_segments)), F.lit(test.depth))
        offset = index if index < 2 * test.depth else index - span
        segment = F.when(
            span > index, F.try_element_at("pieces", F.pmod(window + offset, n_steps))
        )
        return F.coalesce(segment, F.array_repeat(F.lit(math.nan), test.step))

    n_segments = test.reach // test.step
    target_periods = map(get_period, get_window_ids(range(-test.depth, 2 * test.depth)))
    containing_windows = F.collect_list(F.array(*get_window_ids(range(test.depth))))
    return (
        steps.withColumn(
            "period", F.explode(F.array_distinct(F.array(*target_periods)))
        )
        .groupBy(*series_cols, "n_steps", "period")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(step, "piece"))).alias("pieces"),
            F.array_distinct(F.flatten(containing_windows)).alias("windows"),
        )
        .withColumn("window", F.explode("windows"))
        .where(get_period(window) == F.col("period"))
        .select(
            *series_cols,
            window,
            F.concat(*map(get_segment, range(n_segments))).alias("values"),
        )
    )


def _verify_candidates(candidates: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute exact candidate statistics by joining on period and exploding into days locally."""
    # Missing values compress away on disk, so Spark could underestimate the size and broadcast.
    packed = periods.select("type", "period", "ticker", "values").hint("merge")
    a, b = (packed.toDF("type", "period", f"ticker_{side}", side) for side in "ab")
    correlation = F.try_divide(
        F.covar_samp("a", "b"), F.stddev_samp("a") * F.stddev_samp("b")
    )
    return (
        candidates.join(a, ["type", "ticker_a"])
        .join(b, ["type", "ticker_b", "period"])
        .select(*PAIR_KEY, F.inline(F.arrays_zip("a", "b")))
        .where(~F.isnan("a") & ~F.isnan("b"))
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("n_shared"),
            clamp(correlation, -1.0, 1.0).alias("correlation"),
        )
    )

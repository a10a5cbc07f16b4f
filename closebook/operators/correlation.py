"""Pairwise Pearson correlations between series, computed over each pair's shared timestamps.

A self-join on timestamp would shuffle one row per pair and day, so this uses blocked matrix
multiplication instead: series are hashed into blocks, timestamps are grouped into periods, and a
task multiplies one tile of two blocks over one period. Tile size is independent of data volume, and
pairs are filtered within the tile. The remaining pairs are emitted one strip at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.numeric import clamp
from closebook.operators.joins import lookup_join, stack, with_group_aggregates
from closebook.operators.kernels import (
    MEANS,
    MOMENTS,
    PairFilter,
    tile_moments,
    split_tile_into_strips,
)
from closebook.operators.panel import Panel
from closebook.runtime import materialize, prepare_for_reuse
from closebook.schemas import COMMODITY, INDEX, PRICE_KEY, SERIES_KEY

MIN_SHARED_DAYS = 20

# Correlations that are equal to this many decimal places rank as ties.
RANKING_PLACES = 9

PAIR_KEY = ("type", "ticker_a", "ticker_b")

_MIN_BLOCK_SERIES = 64
_TILE_PAIR_SCHEMA = "type string, ticker_a string, ticker_b string"


@dataclass(frozen=True)
class TileSize:
    """The series per block and timestamps per period. The default tile holds 32 MB of returns."""

    series: int = 512
    times: int = 4096


@dataclass(frozen=True)
class PackedSeries:
    """Daily returns packed into one row per series and ``period``, as (slot, value) ``cells``.

    ``values`` holds the same returns as a dense array with NaN in empty slots, so a task can read
    the rows of a tile as a zero-copy matrix.

    Every series has a row in period 0, and ``is_whole`` is true if that is its only row.
    ``n_series`` estimates the size of the largest asset class. Periods may be ``stretch`` times the
    usual length, in which case blocks shrink by the same factor.
    """

    rows: DataFrame
    n_series: int
    has_one_period: bool
    stretch: int = 1

    def able_to_pass(self, pair_filter: PairFilter) -> PackedSeries:
        """Prune single-period series that are constant or too short to pass the pair filter."""
        is_long_enough = F.size("cells") >= pair_filter.min_shared
        varies = F.array_min("cells.value") < F.array_max("cells.value")
        return replace(
            self, rows=self.rows.where((is_long_enough & varies) | ~F.col("is_whole"))
        )


def pack_series(returns: Panel, tile: TileSize = TileSize()) -> PackedSeries:
    """Pack the non-null returns, assigning the most frequent timestamps to the first period.

    A tile can filter out a pair only if it holds all of the pair's shared days. Long histories
    therefore use longer, narrower tiles, down to the minimum efficient block size.
    """
    counts = returns.source.groupBy("type").agg(
        F.approx_count_distinct("ticker").alias("series")
    )
    timestamps = prepare_for_reuse(returns.source.select("timestamp").distinct())
    n_series = counts.agg(F.max("series")).first()[0] or 0
    n_times = timestamps.count()
    values = returns.rows.select(
        *PRICE_KEY, F.col("daily_return").cast("double").alias("value")
    )
    has_value = F.col("value").isNotNull()
    cells = F.sort_array(F.collect_list(F.when(has_value, F.struct("slot", "value"))))
    stretch = max(
        1, min(math.ceil(n_times / tile.times), tile.series // _MIN_BLOCK_SERIES)
    )
    if n_times <= stretch * tile.times:
        slots = Panel.of(timestamps, []).numbered("slot").rows
        with_slots = lookup_join(values, slots, ["timestamp"], bounded=True)
        period_cols = {
            "period": F.lit(0),
            "is_whole": F.lit(True),
            "values": densify_cells(n_times),
        }
        df = (
            with_slots.groupBy("ticker", "type")
            .agg(cells.alias("cells"))
            .withColumns(period_cols)
        )
        return PackedSeries(df, n_series, has_one_period=True, stretch=stretch)

    values = materialize(values)
    timestamp_counts = materialize(values.where(has_value).groupBy("timestamp").count())
    ranked = (
        Panel.of(timestamp_counts, [], [-F.col("count"), "timestamp"])
        .numbered("rank")
        .rows
    )
    period = F.floor((F.col("rank") - 1) / tile.times)
    slot = (F.col("rank") - 1) % tile.times + 1
    periods = ranked.select("timestamp", period.alias("period"), slot.alias("slot"))
    placeholders = values.select(*SERIES_KEY, F.lit(0).alias("period")).distinct()
    bucketed = stack(
        [lookup_join(values.where(has_value), periods, ["timestamp"]), placeholders]
    )
    period_cells = materialize(
        bucketed.groupBy("ticker", "type", "period").agg(cells.alias("cells"))
    )
    df = with_group_aggregates(period_cells, SERIES_KEY, is_whole=F.count("*") == 1)
    df = df.withColumn("values", densify_cells(tile.times))
    return PackedSeries(df, n_series, has_one_period=False)


def compute_pair_correlations(
    packed: PackedSeries,
    pair_filter: PairFilter | None = None,
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Compute ``n_shared`` and ``correlation`` for pairs in each asset class, lower ticker first.

    Without a filter, returns all pairs, including self-pairs.
    """
    series = (packed.able_to_pass(pair_filter) if pair_filter else packed).rows
    n_blocks = F.lit(_block_count(packed, tile))
    tiles = assign_tiles(series, n_blocks)
    return normalize_pair_order(
        correlate_tiles(tiles, packed.has_one_period, pair_filter)
    )


def correlation_matrix(returns: Panel, tile: TileSize = TileSize()) -> DataFrame:
    """Return the full correlation matrix of each asset class, with one row per cell.

    The correlation is null if either series is constant on the shared days. Only one triangle is
    computed, so the matrix is exactly symmetric.
    """
    a, b = F.col("ticker_a"), F.col("ticker_b")
    swapped_pair = F.struct(b.alias("ticker_a"), a.alias("ticker_b"))
    cells = F.inline(F.array_distinct(F.array(F.struct(a, b), swapped_pair)))
    exact_diagonal = F.when(a == b, F.signum("correlation")).otherwise(
        F.col("correlation")
    )
    return (
        compute_pair_correlations(pack_series(returns, tile), tile=tile)
        .withColumn("correlation", exact_diagonal)
        .select("type", cells, "n_shared", "correlation")
    )


def cross_asset_peers(
    returns: Panel,
    top_n: int = 3,
    min_shared: int = MIN_SHARED_DAYS,
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Return the ``top_n`` commodities by absolute correlation with each index."""
    packed = pack_series(returns, tile)
    series = packed.rows.where(F.col("type").isin(INDEX, COMMODITY))
    n_blocks = F.lit(_block_count(packed, tile))
    is_index = F.col("type") == INDEX
    block = _block(n_blocks)
    other = F.col("other_block")
    tiles = series.withColumn("other_block", _explode_block_ids(n_blocks)).withColumns(
        {
            "tile": F.when(is_index, block * n_blocks + other).otherwise(
                other * n_blocks + block
            ),
            "is_a": is_index,
            "is_b": ~is_index,
            "type": F.lit(INDEX),
        }
    )
    pairs = correlate_tiles(
        tiles, packed.has_one_period, PairFilter(min_shared, strongest=top_n)
    )
    rank_window = Window.partitionBy("ticker_a").orderBy(F.desc("strength"), "ticker_b")
    return (
        pairs.withColumn("strength", F.round(F.abs("correlation"), RANKING_PLACES))
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .select(
            F.col("ticker_a").alias("index_ticker"),
            F.col("position").cast("bigint"),
            F.col("ticker_b").alias("commodity_ticker"),
            "n_shared",
            "correlation",
        )
    )


def assign_tiles(series: DataFrame, n_blocks: Column) -> DataFrame:
    """Replicate each series to every upper-triangle ``tile`` that includes its block."""
    block = _block(n_blocks)
    other = F.col("other_block")
    tile_cols = {
        "tile": F.least(block, other) * n_blocks + F.greatest(block, other),
        "is_a": block <= other,
        "is_b": block >= other,
    }
    return series.withColumn("other_block", _explode_block_ids(n_blocks)).withColumns(
        tile_cols
    )


def correlate_tiles(
    tiles: DataFrame, has_one_period: bool, pair_filter: PairFilter | None
) -> DataFrame:
    """Compute correlations between the two blocks of packed series in each tile."""
    unused_cols = MEANS if has_one_period else ()
    fields = [
        f"{name} double" for name in (*MOMENTS, *MEANS) if name not in unused_cols
    ]

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strip in split_tile_into_strips(batches):
            yield from tile_moments(strip, pair_filter).drop_columns(
                unused_cols
            ).to_batches()

    tile_key = ["type", "tile", "period"]
    series = tiles.select(*tile_key, "ticker", "values", "is_whole", "is_a", "is_b")
    moments = series.groupBy(*tile_key).applyInArrow(
        compute_moments, ", ".join([_TILE_PAIR_SCHEMA, *fields])
    )
    if not has_one_period:
        moments = _merge_period_moments(moments)
    correlation = F.try_divide("products", F.sqrt("squares_a") * F.sqrt("squares_b"))
    pairs = moments.select(
        *PAIR_KEY,
        F.col("n_shared").cast("bigint"),
        clamp(correlation, -1.0, 1.0).alias("correlation"),
    )
    if pair_filter is None:
        return pairs
    return pairs.where(
        (F.col("n_shared") >= pair_filter.min_shared)
        & (F.col("correlation") >= pair_filter.min_correlation)
    )


def normalize_pair_order(pairs: DataFrame) -> DataFrame:
    tickers = ("ticker_a", "ticker_b")
    return pairs.withColumns(
        {"ticker_a": F.least(*tickers), "ticker_b": F.greatest(*tickers)}
    )


def densify_cells(n_slots: Column | int) -> Column:
    """Convert sorted ``cells`` with 1-based slots to a dense array, with NaN in empty slots."""

    def pad(start: Column, end: Column | int) -> Column:
        return F.array_repeat(F.lit(math.nan), (end - F.zeroifnull(start)).cast("int"))

    def expand(cell: Column, idx: Column) -> Column:
        prev_slot = F.get("cells", idx - 1)["slot"]
        padded = F.array_append(pad(prev_slot, cell["slot"] - 1), cell["value"])
        return F.when(prev_slot == cell["slot"], F.array()).otherwise(padded)

    return F.concat(
        F.flatten(F.transform("cells", expand)), pad(F.array_max("cells.slot"), n_slots)
    )


def _merge_period_moments(moments: DataFrame) -> DataFrame:
    """Merge each pair's moments across periods, adding the variation between period means.

    Means are computed relative to their minimum base, which keeps a constant series at exactly 0.
    """
    pair_window = Window.partitionBy(*PAIR_KEY)
    count = F.col("n_shared")

    def rebase_mean(side: str) -> Column:
        base = F.when(count > 0, F.col(f"base_{side}"))
        return F.zeroifnull(base - F.min(base).over(pair_window)) + F.col(
            f"offset_{side}"
        )

    def merge_moment(name: str, x: Column, y: Column) -> Column:
        correction = (
            F.sum(count * x) * F.sum(count * y) / F.greatest(F.sum(count), F.lit(1))
        )
        return (F.sum(name) + (F.sum(count * x * y) - correction)).alias(name)

    a, b = F.col("mean_a"), F.col("mean_b")
    return (
        moments.withColumns({"mean_a": rebase_mean("a"), "mean_b": rebase_mean("b")})
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum(count).alias("n_shared"),
            merge_moment("squares_a", a, a),
            merge_moment("squares_b", b, b),
            merge_moment("products", a, b),
        )
    )


def _block_count(packed: PackedSeries, tile: TileSize) -> int:
    """Return enough blocks to bound the tile size, or more if there are fewer tiles than cores."""
    cores = packed.rows.sparkSession.sparkContext.defaultParallelism
    parallel_blocks = min(math.isqrt(2 * cores), packed.n_series // _MIN_BLOCK_SERIES)
    return max(
        1, math.ceil(packed.n_series * packed.stretch / tile.series), parallel_blocks
    )


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("ticker"), n_blocks)


def _explode_block_ids(n_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_blocks - 1))

"""Range-partition series that are too long for one task into ordered, overlapping slices.

Slice boundaries come from a sample of the rows, one every few hundred sampled positions per series.
Each sampled position is an actual row, so going back n samples from a boundary covers at least n
rows. A slice that includes this overlap therefore gives exact results for any window of n rows.
Sampling affects only how balanced the slices are, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.columns import columns
from closebook.operators.joins import lookup_join
from closebook.runtime import materialize, is_small_input

SLICE = "_slice"
IS_SLICED = "_is_cut"
IS_OVERLAP_ROW = "_is_copy"

SLICE_ROWS_SETTING = "spark.closebook.sliceRows"
SLICES_PER_PARTITION = 4
MIN_SLICE_ROWS = 50_000
MAX_SLICES = 200_000
SAMPLES_PER_SLICE = 400


class Overlap(NamedTuple):
    """Number of rows a slice can access before its first row and after its last."""

    preceding: int
    following: int


class SliceSize(NamedTuple):
    """Target rows per slice and the estimated slice count of the longest series."""

    rows: int
    most_slices: int


class SeriesLengths:
    """Series length statistics for a table, computed lazily by scanning the key columns."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.rows = rows
        self._keys = keys

    @cached_property
    def longest(self) -> int:
        return self._total_and_longest(self.rows)[1]

    @cached_property
    def slice_size(self) -> SliceSize | None:
        """The slice size, or None if no series needs slicing. Shuffles only a sample of the keys.

        Slicing applies once a series exceeds the average shuffle partition, and each slice is a
        quarter of that size. The boundary count thus scales with partition count, not data volume.
        ``spark.closebook.sliceRows`` overrides the size. Boundaries are broadcast, so their count
        is capped at ``MAX_SLICES`` regardless of either setting.
        """
        conf = self.rows.sparkSession.conf
        configured_size = int(conf.get(SLICE_ROWS_SETTING, "0"))
        if not configured_size and is_small_input(self.rows):
            return None
        fraction = min(1.0, SAMPLES_PER_SLICE / (configured_size or MIN_SLICE_ROWS))
        sample_counts = self._total_and_longest(self.rows.sample(fraction, seed=0))
        total_rows, max_length = (count / fraction for count in sample_counts)
        n_slices = SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
        size = configured_size or max(MIN_SLICE_ROWS, int(total_rows / n_slices))
        size = max(size, int(total_rows / MAX_SLICES))
        if max_length <= SLICES_PER_PARTITION * size:
            return None
        return SliceSize(size, math.ceil(max_length / size))

    def _total_and_longest(self, rows: DataFrame) -> tuple[int, int]:
        lengths = rows.groupBy(*columns(self._keys)).agg(F.count("*").alias("_length"))
        total_rows, max_length = lengths.agg(F.sum("_length"), F.max("_length")).first()
        return total_rows or 0, max_length or 0


class Slicer:
    """Computes slice boundaries from ``rows``, valid for any table with rows at those positions."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column],
        lengths: SeriesLengths,
    ):
        self._rows = rows
        self._keys = keys
        self._order = order
        self.lengths = lengths

    @property
    def is_needed(self) -> bool:
        return self.lengths.slice_size is not None

    @property
    def position(self) -> Column:
        """A row's sort key within its series, as a single comparable struct."""
        return F.struct(*(key.alias(f"key_{i}") for i, key in enumerate(self._order)))

    def has_crowded_position(self) -> bool:
        """Return whether one sort key has more rows than fit in a slice; ties cannot be split."""
        return not self._landmarks.where(
            F.col("_rows") > self._landmarks_per_slice
        ).isEmpty()

    def cut(self, rows: DataFrame, overlap: Overlap) -> DataFrame:
        """Add a ``SLICE`` index that increases with position, and a per-series ``IS_SLICED`` flag.

        Rows near a boundary are copied into the adjacent slice and flagged ``IS_OVERLAP_ROW``.
        """
        primary_slice = F.col("_home")
        position = F.col("_position")
        target_slices = F.array(
            primary_slice,
            F.when(
                position >= F.get("_cuts", primary_slice)["overlap_from"],
                primary_slice + 1,
            ),
            F.when(
                position < F.get("_cuts", primary_slice - 1)["overlap_until"],
                primary_slice - 1,
            ),
        )
        return (
            self._locate(rows, overlap)
            .withColumn(IS_SLICED, F.col("_cuts").isNotNull())
            .withColumn(SLICE, F.explode(target_slices))
            .where(F.col(SLICE).isNotNull())
            .withColumn(IS_OVERLAP_ROW, F.col(SLICE) != primary_slice)
            .drop("_home", "_cuts", "_position")
        )

    def _locate(self, rows: DataFrame, overlap: Overlap) -> DataFrame:
        """Count the boundaries at or before each row, using binary search unrolled for codegen."""
        indexed = lookup_join(rows, self._cuts(overlap), self._keys, bounded=True)
        indexed = indexed.withColumns({"_position": self.position, "_home": F.lit(0)})
        primary_slice = F.col("_home")
        for bit in range(self.lengths.slice_size.most_slices.bit_length(), -1, -1):
            step = 1 << bit
            reached_boundary = F.get("_cuts", primary_slice + (step - 1))[
                "start"
            ] <= F.col("_position")
            indexed = indexed.withColumn(
                "_home", primary_slice + F.when(reached_boundary, step).otherwise(0)
            )
        return indexed

    def _cuts(self, overlap: Overlap) -> DataFrame:
        """Return one row per long series with a sorted array of its slice boundaries."""
        stride = max(self._landmarks_per_slice, *overlap)
        keys = columns(self._keys)
        series_window = Window.partitionBy(*keys).orderBy("_position")
        boundary = F.struct(
            F.col("_position").alias("start"),
            F.lag("_position", overlap.preceding)
            .over(series_window)
            .alias("overlap_from"),
            F.lead("_position", overlap.following)
            .over(series_window)
            .alias("overlap_until"),
        )
        index = F.col("_index")
        return (
            self._landmarks.withColumns(
                {"_cut": boundary, "_index": F.row_number().over(series_window) - 1}
            )
            .where(
                (index > 0)
                & (index % stride == 0)
                & F.col("_cut.overlap_until").isNotNull()
            )
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
        )

    @property
    def _landmarks_per_slice(self) -> int:
        return min(SAMPLES_PER_SLICE, self.lengths.slice_size.rows)

    @cached_property
    def _landmarks(self) -> DataFrame:
        """The sampled positions, materialized so that every consumer sees the same boundaries."""
        fraction = self._landmarks_per_slice / self.lengths.slice_size.rows
        sample = self._rows.sample(fraction, seed=0)
        positions = sample.groupBy(
            *columns(self._keys), self.position.alias("_position")
        )
        return materialize(positions.agg(F.count("*").alias("_rows")))

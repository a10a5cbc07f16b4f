"""A table of ordered series, with window operations that stay exact and parallel under skew."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.columns import ColumnOrName, columns
from closebook.operators.joins import lookup_join
from closebook.operators.slicing import (
    IS_OVERLAP_ROW,
    IS_SLICED,
    SLICE,
    Overlap,
    SeriesLengths,
    Slicer,
)
from closebook.runtime import materialize
from closebook.schemas import SERIES_KEY

# Minimum overlap between slices, so that consecutive window operations can share one shuffle.
DEFAULT_OVERLAP = Overlap(preceding=40, following=2)
NO_OVERLAP = Overlap(0, 0)


@dataclass(frozen=True)
class Panel:
    """A DataFrame partitioned into series by ``keys``, each sorted ascending by ``order``.

    A standard Spark window processes a whole series in one task. A panel counts the rows per
    series once and uses standard windows if none is oversized. Otherwise, it splits the oversized
    series into slices that run in parallel and produce the same results. In both cases,
    consecutive operations share a shuffle and sort.
    """

    keys: tuple[str, ...]
    order: tuple[Column, ...]
    _frame: DataFrame
    _slicer: Slicer
    # The remaining slice overlap in which every column is still valid, or None if not sliced.
    _overlap: Overlap | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = SERIES_KEY,
        order: Sequence[ColumnOrName] = ("timestamp",),
    ) -> Panel:
        """Create a panel from ``df``. ``order`` sorts nulls first; tie order is undefined."""
        keys, order = tuple(keys), tuple(columns(order))
        return cls(keys, order, df, Slicer(df, keys, order, SeriesLengths(df, keys)))

    @property
    def rows(self) -> DataFrame:
        if self._overlap is None:
            return self._frame
        return self._frame.where(~F.col(IS_OVERLAP_ROW)).drop(
            SLICE, IS_SLICED, IS_OVERLAP_ROW
        )

    @property
    def source(self) -> DataFrame:
        """The original DataFrame, for reading keys and timestamps without evaluating windows."""
        return self._slicer.lengths.rows

    @property
    def longest(self) -> int:
        """An upper bound on the row count of any series. Computing it requires a scan."""
        return self._slicer.lengths.longest

    def with_rows(self, df: DataFrame) -> Panel:
        """Replace the data with the same series read back from a table, reusing the row counts."""
        return replace(self, _frame=df, _overlap=None)

    def with_columns(self, **values: Column) -> Panel:
        """Add or replace columns other than the key and ordering columns."""
        return replace(self, _frame=self._frame.withColumns(values))

    def with_lookup(self, lookup: DataFrame, keys: Sequence[str]) -> Panel:
        """Join a lookup table that is unique on ``keys``."""
        return replace(self, _frame=lookup_join(self._frame, lookup, keys))

    def drop(self, *names: str) -> Panel:
        return replace(self, _frame=self._frame.drop(*names))

    def where(self, condition: Column) -> Panel:
        """Filter rows. Subsequent windows include only the remaining rows."""
        is_sliced = self._overlap is not None
        filtered = replace(
            self,
            _frame=self._frame.where(condition),
            _overlap=NO_OVERLAP if is_sliced else None,
        )
        sample_source = filtered._cut_rows if is_sliced else filtered.rows
        return replace(
            filtered,
            _slicer=Slicer(sample_source, self.keys, self.order, self._slicer.lengths),
        )

    def first_of_ties(self, *tiebreak: ColumnOrName) -> Panel:
        """Deduplicate on the key and ordering columns, keeping the first row by ``tiebreak``."""
        if self._slicer.is_needed and self._slicer.has_crowded_position():
            # Spark applies this rank limit map-side, before duplicates are shuffled to one task.
            dedup_window = Window.partitionBy(*columns(self.keys), *self.order).orderBy(
                *tiebreak
            )
            ranked = self.rows.withColumn("_copy", F.row_number().over(dedup_window))
            return self.with_rows(ranked.where(F.col("_copy") == 1).drop("_copy"))
        panel = self._reaching(NO_OVERLAP)
        position = self._slicer.position
        previous = F.lag(position).over(panel._window.orderBy(*self.order, *tiebreak))
        flagged = panel._frame.withColumn("_is_first", ~position.eqNullSafe(previous))
        return replace(panel, _frame=flagged.where("_is_first").drop("_is_first"))

    def rolling(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        *,
        preceding: int = 0,
        following: int = 0,
    ) -> Panel:
        """Add the columns that ``build_columns`` defines over the ordered series window.

        They may read at most ``preceding`` rows back and ``following`` rows ahead.
        """
        panel = self._reaching(Overlap(preceding, following))
        result = panel.with_columns(**build_columns(panel._window))
        overlap = panel._overlap
        if overlap is None:
            return result
        remaining_overlap = Overlap(
            overlap.preceding - preceding, overlap.following - following
        )
        return replace(result, _overlap=remaining_overlap)

    def with_previous(self, name: str, value: ColumnOrName) -> Panel:
        """Add the previous row's ``value`` (lag), which is null on the first row of a series."""
        return self.rolling(
            lambda window: {name: F.lag(value).over(window)}, preceding=1
        )

    def with_next(self, name: str, value: ColumnOrName) -> Panel:
        """Add the next row's ``value`` (lead), which is null on the last row of a series."""
        return self.rolling(
            lambda window: {name: F.lead(value).over(window)}, following=1
        )

    def running_max(self, name: str, value: Column, inclusive: bool = True) -> Panel:
        """Add the running maximum of non-null values, including the current row by default."""
        return self._running(name, value, F.max, F.greatest, inclusive)

    def running_sum(self, name: str, value: Column) -> Panel:
        """Add the running sum of non-null values, including the current row."""
        return self._running(name, value, F.sum, lambda a, b: F.coalesce(a + b, a, b))

    def numbered(self, name: str) -> Panel:
        """Add a 1-based row number within each series, as a 64-bit integer."""
        return self.running_sum(name, F.lit(1))

    def with_totals(self, **aggregates: Column) -> Panel:
        """Add aggregates computed over the entire series to each row."""
        panel = self._without_copies()
        full_window = panel._window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        panel = panel.with_columns(
            **{name: expr.over(full_window) for name, expr in aggregates.items()}
        )
        if panel._overlap is None:
            return panel

        totals_struct = F.struct(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        totals = panel._cut_rows.groupBy(*columns(self.keys)).agg(
            totals_struct.alias("_totals")
        )
        total_cols = {
            name: F.when(F.col(IS_SLICED), F.col("_totals")[name]).otherwise(
                F.col(name)
            )
            for name in aggregates
        }
        return (
            panel._with_slice_facts(totals, self.keys)
            .with_columns(**total_cols)
            .drop("_totals")
        )

    def _running(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[ColumnOrName], Column],
        combine: Callable[[Column, Column], Column],
        inclusive: bool = True,
    ) -> Panel:
        """Run a prefix scan within each slice, then combine with the total of preceding slices."""
        panel = self._without_copies()
        running_window = panel._window.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        scanned = panel.with_columns(**{name: aggregate(value).over(running_window)})
        if panel._overlap is None:
            return scanned

        keys = columns(self.keys)
        slice_window = Window.partitionBy(*keys).orderBy(SLICE)
        preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_totals = (
            panel._cut_rows.groupBy(*keys, SLICE)
            .agg(aggregate(value).alias("_total"))
            .select(
                *keys,
                SLICE,
                aggregate("_total").over(preceding_slices).alias("_carried"),
            )
        )
        return (
            scanned._with_slice_facts(prefix_totals, [*self.keys, SLICE])
            .with_columns(**{name: combine(F.col("_carried"), F.col(name))})
            .drop("_carried")
        )

    def _reaching(self, min_overlap: Overlap) -> Panel:
        """Slice or re-slice oversized series unless the current overlap covers ``min_overlap``."""
        has_min_overlap = self._overlap is not None and all(
            map(operator.ge, self._overlap, min_overlap)
        )
        if has_min_overlap or not self._slicer.is_needed:
            return self
        overlap = Overlap(*map(max, min_overlap, DEFAULT_OVERLAP))
        return replace(
            self, _frame=self._slicer.cut(self.rows, overlap), _overlap=overlap
        )

    def _without_copies(self) -> Panel:
        panel = self._reaching(NO_OVERLAP)
        if panel._overlap is None:
            return panel
        return replace(
            panel,
            _frame=panel._frame.where(~F.col(IS_OVERLAP_ROW)),
            _overlap=NO_OVERLAP,
        )

    def _with_slice_facts(self, lookup: DataFrame, keys: Sequence[str]) -> Panel:
        """Broadcast join a lookup table that has at most one row per slice."""
        return replace(
            self,
            _frame=lookup_join(self._frame, materialize(lookup), keys, bounded=True),
        )

    @property
    def _cut_rows(self) -> DataFrame:
        """The non-overlap rows of sliced series. Spark applies this filter before the shuffle."""
        return self._frame.where(F.col(IS_SLICED) & ~F.col(IS_OVERLAP_ROW))

    @property
    def _window(self) -> WindowSpec:
        # Reverse the keys: the last is the most selective, and Spark sorts fastest with it first.
        slice_keys = [] if self._overlap is None else [SLICE, IS_SLICED]
        return Window.partitionBy(*columns([*self.keys[::-1], *slice_keys])).orderBy(
            *self.order
        )


def trailing_window(window: WindowSpec, window_size: int) -> WindowSpec:
    """Return a window frame of up to ``window_size`` rows ending at the current row."""
    return window.rowsBetween(1 - window_size, Window.currentRow)

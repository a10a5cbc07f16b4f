"""Distributed matrix of an asset class's returns, for multiplying by a few vectors at a time.

Each series is packed once into a sparse row. Vectors are indexed by time slot, so their size is
independent of the number of series, and each product takes a single pass over the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.joins import lookup_join, stack
from closebook.operators.kernels import project_rows, sum_weighted_rows
from closebook.operators.matrix import assign_time_slots
from closebook.operators.panel import Panel
from closebook.runtime import map_in_parallel, materialize, create_empty_df
from closebook.schemas import PRICE_KEY

# Caps each broadcast vector at 32 MB, which is enough for 16,000 years of trading days.
MAX_TIMESTAMPS = 4_000_000


@dataclass(frozen=True)
class ReturnsMatrix:
    """Sparse matrix of standardised returns, with one row per series and 0 for missing values."""

    rows: DataFrame
    n_times: int

    def with_unit_rows(self) -> ReturnsMatrix:
        """Normalise rows to unit length, so the dot product of two rows is their correlation."""
        normalized = F.transform(
            "values", lambda value: value / F.sqrt(F.col("n_returns") - 1)
        )
        return replace(self, rows=self.rows.withColumn("values", normalized))

    def project(self, vectors: np.ndarray) -> DataFrame:
        """Return each series' ``n_returns``, ``volatility`` and ``projections`` onto vectors."""
        vectors_bc = self.rows.sparkSession.sparkContext.broadcast(vectors)
        metadata = self.rows.drop("slots", "values")
        schema = metadata.withColumn(
            "projections", F.lit(None).cast("array<double>")
        ).schema
        return self.rows.mapInArrow(
            lambda batches: project_rows(batches, vectors_bc.value), schema
        )

    def combine(
        self,
        vectors: np.ndarray,
        weight_fn: Callable[[np.ndarray], np.ndarray] = np.positive,
    ) -> np.ndarray:
        """For each vector, sum the rows weighted by ``weight_fn`` of their projections onto it."""
        vectors_bc = self.rows.sparkSession.sparkContext.broadcast(vectors)
        sum_cols = [f"sum_{i}" for i in range(vectors.shape[1])]
        schema = ", ".join(["slot bigint", *(f"{name} double" for name in sum_cols)])
        totals = (
            self.rows.select("slots", "values")
            .mapInArrow(
                lambda batches: sum_weighted_rows(
                    batches, vectors_bc.value, weight_fn, sum_cols
                ),
                schema,
            )
            .groupBy("slot")
            .sum(*sum_cols)
            .toArrow()
        )
        vectors_bc.destroy()
        sums = np.zeros_like(vectors)
        sums[totals["slot"].to_numpy()] = np.column_stack(totals.columns[1:])
        return sums


def apply_per_asset_class(
    returns: Panel,
    min_returns: int,
    solver: Callable[[ReturnsMatrix], DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``solver`` to each asset class's returns matrix and union the results.

    Series with fewer than ``min_returns`` returns or zero volatility are excluded.
    """
    spark = returns.rows.sparkSession
    daily_return = F.col("daily_return")
    slots = assign_time_slots(returns.source)
    slot_counts = dict(slots.groupBy("type").count().collect())
    if max(slot_counts.values(), default=0) > MAX_TIMESTAMPS:
        raise ValueError(
            f"Over {MAX_TIMESTAMPS} distinct timestamps; put them on a common grid."
        )

    mean = F.col("mean")
    volatility = F.col("volatility")
    standardized = F.transform(
        "cells.daily_return", lambda value: (value - mean) / volatility
    )
    non_null_returns = returns.rows.where(daily_return.isNotNull()).select(
        *PRICE_KEY, daily_return
    )
    matrix_rows = materialize(
        lookup_join(non_null_returns, slots, ["type", "timestamp"])
        .groupBy("ticker", "type")
        .agg(
            F.count("*").alias("n_returns"),
            F.avg(daily_return).alias("mean"),
            F.stddev_samp(daily_return).alias("volatility"),
            F.collect_list(F.struct("slot", daily_return)).alias("cells"),
        )
        .where((F.col("n_returns") >= min_returns) & (volatility > 0))
        .withColumns({"slots": F.col("cells.slot"), "values": standardized})
        .drop("mean", "cells")
    )

    def solve_asset_class(asset_class: str) -> DataFrame:
        return solver(
            ReturnsMatrix(
                matrix_rows.where(F.col("type") == asset_class),
                slot_counts[asset_class],
            )
        )

    results = map_in_parallel(
        spark, solve_asset_class, matrix_rows.agg(F.collect_set("type")).first()[0]
    )
    return stack([create_empty_df(spark, schema), *results])

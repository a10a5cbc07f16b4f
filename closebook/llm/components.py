"""Scalable connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each step is an aggregation and a join, so no task collects a node's adjacency list, and the number
of edges never grows. A chain of n nodes converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.joins import lookup_join
from closebook.runtime import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``high`` and ``low``, the larger and smaller endpoint of each edge.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while True:
        edges = materialize(_small_star(_large_star(edges.select("high", "low"))))
        if edges.where("moved").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    moved = F.col("least").isNotNull()
    return joined.select(
        "high", F.coalesce("least", "low").alias("low"), moved.alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_min_neighbour = F.col("low") == F.col("least")
    high = F.when(is_min_neighbour, F.col("high")).otherwise(F.col("low"))
    return (
        lookup_join(edges, _min_neighbours(edges), ["high"])
        .groupBy(high.alias("high"), F.col("least").alias("low"))
        .agg(F.bool_or(F.col("moved") | ~is_min_neighbour).alias("moved"))
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))

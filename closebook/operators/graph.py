"""Spanning forests and connected components of each asset class's ticker graph.

Both reduce the graph in the same two ways. Each task first drops edges that form a cycle within its
partition (filtering; Lattanzi et al., 2011). While too many edges remain, Boruvka steps contract
every node's minimum-weight edge, which at least halves the node count. The remaining edges go to a
single task per asset class only after a count confirms that there are few enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.joins import lookup_join, stack, with_group_aggregates
from closebook.operators.kernels import local_spanning_forest, thin_edges
from closebook.runtime import materialize
from closebook.schemas import SERIES_KEY

MAX_EDGES_PER_TASK = 500_000


class _ContractionStep(NamedTuple):
    """The forest edges selected in one step, and the resulting ``node`` to ``root`` mapping."""

    edges: DataFrame
    roots: DataFrame


def spanning_forest(
    edges: DataFrame, order: Sequence[str], max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the minimum spanning forest of the edges between ``ticker_a`` and ``ticker_b``.

    ``order`` lists the columns that rank the edges in ascending order. It must not produce ties.
    """
    return stack(
        step.edges.select(*edges.columns)
        for step in _contract(edges, order, max_task_edges)
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ticker with its component's ``cluster_ticker`` (minimum) and ``cluster_size``."""
    endpoint_cols = ["ticker_a", "ticker_b"]
    labelled = nodes.select(*SERIES_KEY, F.col("ticker").alias("component"))
    for step in _contract(
        edges.select("type", *endpoint_cols), endpoint_cols, max_task_edges
    ):
        labelled = _map_to_roots(labelled, "component", step.roots)
    return with_group_aggregates(
        materialize(labelled),
        ["type", "component"],
        cluster_ticker=F.min("ticker"),
        cluster_size=F.count("*"),
    ).drop("component")


def _contract(
    edges: DataFrame, order: Sequence[str], max_task_edges: int
) -> list[_ContractionStep]:
    """Contract until no edges remain, tracking merged endpoints in ``source`` and ``target``."""
    prune_edges = partial(thin_edges, order=order, chunk_edges=max_task_edges)
    edges = edges.withColumns(
        {"source": F.col("ticker_a"), "target": F.col("ticker_b")}
    )
    steps = []
    while True:
        edges = materialize(edges.mapInArrow(prune_edges, edges.schema))
        if edges.count() <= max_task_edges:
            return [*steps, _contract_locally(edges, order)]
        step = _contract_min_edges(edges, order)
        steps.append(step)
        merged = _map_to_roots(
            _map_to_roots(edges, "source", step.roots), "target", step.roots
        )
        edges = merged.where(F.col("source") != F.col("target"))


def _contract_min_edges(edges: DataFrame, order: Sequence[str]) -> _ContractionStep:
    node = F.col("node")
    min_edge = F.min_by(F.struct(*edges.drop("type").columns), F.struct(*order))
    min_edge_per_node = materialize(
        edges.withColumn("node", F.explode(F.array("source", "target")))
        .groupBy("type", "node")
        .agg(min_edge.alias("edge"))
        .select("type", "node", "edge.*")
    )
    # When two nodes select the same edge, both point to the smaller one, which becomes the root.
    forest_edges = min_edge_per_node.groupBy(*edges.columns).agg(
        F.collect_list("node").alias("nodes")
    )
    neighbour = F.when(node == F.col("source"), F.col("target")).otherwise(
        F.col("source")
    )
    parent = F.when(F.size("nodes") == 2, F.array_min("nodes")).otherwise(neighbour)
    node_edges = forest_edges.withColumn("node", F.explode("nodes"))
    parents = node_edges.select("type", node, parent.alias("root"))
    return _ContractionStep(forest_edges, _resolve_roots(parents))


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Replace each node's parent with the root of its tree, using pointer jumping."""
    while True:
        previous = parents.withColumn("before", F.col("root"))
        updated = materialize(_map_to_roots(previous, "root", parents))
        parents = updated.drop("before")
        if updated.where(F.col("root") != F.col("before")).isEmpty():
            return parents


def _contract_locally(edges: DataFrame, order: Sequence[str]) -> _ContractionStep:
    def build_forest(group_edges: pa.Table) -> pa.Table:
        return local_spanning_forest(group_edges, order)

    schema = edges.withColumn("root", F.col("source")).schema
    forest = edges.groupBy("type").applyInArrow(build_forest, schema)
    node = F.explode(F.array("source", "target")).alias("node")
    return _ContractionStep(forest, forest.select("type", node, "root").distinct())


def _map_to_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmapped nodes unchanged."""
    root_lookup = roots.select(
        "type", F.col("node").alias(node_col), F.col("root").alias("_root")
    )
    joined = lookup_join(df, root_lookup, ["type", node_col])
    return joined.withColumn(node_col, F.coalesce("_root", node_col)).drop("_root")

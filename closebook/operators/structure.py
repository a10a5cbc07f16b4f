"""Correlation graph structure per asset class: clusters and the maximum spanning forest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.correlation import (
    MIN_SHARED_DAYS,
    PAIR_KEY,
    RANKING_PLACES,
    pack_series,
    compute_pair_correlations,
)
from closebook.operators.graph import connected_components, spanning_forest
from closebook.operators.kernels import PairFilter
from closebook.operators.panel import Panel
from closebook.runtime import materialize
from closebook.schemas import SERIES_KEY


def correlation_clusters(
    returns: Panel, min_correlation: float = 0.6, min_shared: int = MIN_SHARED_DAYS
) -> DataFrame:
    """Find connected components of highly correlated series. Isolated series are singletons."""
    edges = compute_pair_correlations(
        pack_series(returns), PairFilter(min_shared, min_correlation)
    )
    return connected_components(returns.source.select(*SERIES_KEY).distinct(), edges)


def correlation_spanning_tree(
    returns: Panel, min_shared: int = MIN_SHARED_DAYS
) -> DataFrame:
    """Build each asset class's maximum spanning forest by correlation, breaking ties by ticker."""
    pair_filter = PairFilter(min_shared, forest_places=RANKING_PLACES)
    packed = pack_series(returns)
    pairs = compute_pair_correlations(packed, pair_filter)
    if packed.has_one_period:
        # Tiles emit few edges, and pruning them in the same task would double its Python workers.
        pairs = materialize(pairs)
    cost = -F.round("correlation", RANKING_PLACES)
    edges = pairs.select(*PAIR_KEY, "correlation", cost.alias("cost"))
    return spanning_forest(edges, order=["cost", "ticker_a", "ticker_b"]).drop("cost")

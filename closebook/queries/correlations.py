"""Queries for analyzing return correlations between instruments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import (
    correlation,
    factor,
    matrix,
    risk_parity,
    similar_pairs,
    structure,
)
from closebook.plans.export import export_returns_matrix
from closebook.queries.inputs import (
    history_returns,
    plausible_history_returns,
    plausible_stored_returns,
)
from closebook.runtime import create_scratch_dir
from closebook.sources.dataset import Dataset


def returns_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date-by-ticker daily returns matrix and its column labels; return the matrix."""
    history = Dataset(spark, data_dir).table("price_history")
    return export_returns_matrix(history, create_scratch_dir(spark, "matrix")).matrix


def returns_wide_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker at each position of an asset class's arrays in :func:`returns_wide`."""
    return matrix.assign_series_positions(
        history_returns(Dataset(spark, data_dir)).source
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations within each asset class over each pair's overlapping dates."""
    return correlation.correlation_matrix(history_returns(Dataset(spark, data_dir)))


def cross_asset_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three commodities whose returns are most strongly correlated with each index."""
    return correlation.cross_asset_peers(
        plausible_history_returns(Dataset(spark, data_dir))
    )


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored instrument pairs with a correlation of at least 0.8 on 60 overlapping days.

    The search is approximate and may miss a few pairs.
    """
    returns = plausible_stored_returns(Dataset(spark, data_dir))
    return similar_pairs.approx_correlated_pairs(returns)


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster instruments into connected components linked by correlations of at least 0.6."""
    return structure.correlation_clusters(
        plausible_history_returns(Dataset(spark, data_dir))
    )


def correlation_spanning_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spanning tree of the strongest correlations in each asset class.

    The tree stays readable when there are too many instruments for a heatmap.
    """
    returns = plausible_history_returns(Dataset(spark, data_dir))
    return structure.correlation_spanning_tree(returns)


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loadings on each asset class's dominant factor, and its explained variance ratio."""
    return factor.market_factor_loadings(
        plausible_history_returns(Dataset(spark, data_dir))
    )


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal risk contribution portfolio weights for each asset class."""
    return risk_parity.risk_parity_weights(
        plausible_history_returns(Dataset(spark, data_dir))
    )

"""Compute an asset class's dominant common factor: the leading singular vector of its returns.

Uses block Lanczos iteration. Each step multiplies a narrow block of vectors in one pass over the
packed series. Using a block separates factors with nearly equal eigenvalues. Convergence is tested
on the residual, so an unconverged vector is never returned.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.panel import Panel
from closebook.operators.returns_matrix import ReturnsMatrix, apply_per_asset_class
from closebook.runtime import materialize
from closebook.schemas import SERIES_KEY

MAX_STEPS = 2000

_LOADINGS_SCHEMA = "type string, ticker string, loading double, explained_share double"
_BLOCK_SIZE = 16
_MAX_BASIS_BLOCKS = 16
# With very many timestamps, the block width is reduced to keep each block near this many elements.
_MAX_BLOCK_ELEMENTS = 1 << 20
_TOLERANCE = 1e-11


def market_factor_loadings(returns: Panel, min_returns: int = 20) -> DataFrame:
    """Return each series' ``loading`` on its class's factor, and the factor's ``explained_share``.

    Returns are standardised and missing values are treated as 0. The loadings have unit norm and a
    non-negative sum.
    """
    return apply_per_asset_class(
        returns, min_returns, _compute_loadings, _LOADINGS_SCHEMA
    )


def leading_eigenpair(
    matmul: Callable[[np.ndarray], np.ndarray], size: int, max_steps: int = MAX_STEPS
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue of a positive semidefinite matrix, and its eigenvector."""
    width = min(size, _BLOCK_SIZE, max(_MAX_BLOCK_ELEMENTS // size, 1))
    block = np.random.default_rng(0).standard_normal((size, width))
    basis = products = np.empty((size, 0))
    for _ in range(max_steps):
        block = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        products = np.hstack([products, matmul(block)])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        ritz_vectors = basis @ eigenvectors[:, -width:]
        block = (
            products @ eigenvectors[:, -width:] - ritz_vectors * eigenvalues[-width:]
        )
        if np.linalg.norm(block[:, -1]) <= _TOLERANCE * eigenvalues[-1]:
            return float(eigenvalues[-1]), ritz_vectors[:, -1]
        if basis.shape[1] >= _MAX_BASIS_BLOCKS * width:
            top_eigenvectors = eigenvectors[:, -_MAX_BASIS_BLOCKS // 2 * width :]
            basis = basis @ top_eigenvectors
            products = products @ top_eigenvectors
    raise ArithmeticError(
        f"The leading factor has not settled after {max_steps} steps."
    )


def _compute_loadings(matrix: ReturnsMatrix) -> DataFrame:
    variance, factor = leading_eigenpair(matrix.combine, matrix.n_times)
    series = materialize(matrix.project(factor[:, None]))
    loading = F.col("projections")[0]
    loading_sum, total_variance = series.agg(
        F.sum(loading), F.sum(F.col("n_returns") - 1)
    ).first()
    scale = variance**0.5 * (-1 if loading_sum < 0 else 1)
    explained_share = F.lit(variance / total_variance).alias("explained_share")
    return series.select(
        *SERIES_KEY, (loading / scale).alias("loading"), explained_share
    )

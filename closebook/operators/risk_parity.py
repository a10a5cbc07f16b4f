"""Risk parity portfolios, in which every instrument has an equal risk contribution.

The covariance matrix is never built. The position at which an instrument contributes one unit of
risk depends only on its covariance with the portfolio's daily returns. The unknown is therefore a
single time series, which must equal the returns of the positions it implies. This fixed point
minimises a convex function (based on Spinu, 2013) and is found by L-BFGS, one data pass per step.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.kernels import unit_risk_position
from closebook.operators.panel import Panel
from closebook.operators.returns_matrix import ReturnsMatrix, apply_per_asset_class
from closebook.runtime import materialize
from closebook.schemas import SERIES_KEY

# Shrink off-diagonal covariances by this fraction so that no portfolio has zero variance.
SHRINKAGE = 0.1
TOLERANCE = 1e-4
MAX_STEPS = 2000

_WEIGHTS_SCHEMA = (
    "type string, ticker string, n_returns bigint, volatility double, weight double, "
    "risk_share double"
)
_STEP_LENGTHS = np.array([1 / 64, 1 / 16, 1 / 4, 1 / 2, 3 / 4, 1, 3 / 2, 3])
_LBFGS_HISTORY_SIZE = 20


def risk_parity_weights(
    returns: Panel, min_returns: int = 20, shrinkage: float = SHRINKAGE
) -> DataFrame:
    """Compute each series' ``weight`` (positive, summing to 1 per asset class) and ``risk_share``.

    Series with too few returns or zero volatility are excluded. Risk shares are equal to within a
    relative ``TOLERANCE``. Raises ``ArithmeticError`` if the solver does not converge.
    """
    if not 0 < shrinkage <= 1:
        raise ValueError("shrinkage must be above 0 and at most 1.")
    return apply_per_asset_class(
        returns,
        min_returns,
        partial(_solve_weights, shrinkage=shrinkage),
        _WEIGHTS_SCHEMA,
    )


def _solve_weights(matrix: ReturnsMatrix, shrinkage: float) -> DataFrame:
    matrix, position_fn = matrix.with_unit_rows(), partial(
        unit_risk_position, shrinkage=shrinkage
    )

    def compute_gradients(estimates: np.ndarray) -> np.ndarray:
        return estimates - matrix.combine(estimates, position_fn)

    estimate = np.zeros(matrix.n_times)
    gradient = compute_gradients(estimate[:, None])[:, 0]
    step_scale = 1.0
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        if np.linalg.norm(gradient) <= TOLERANCE:
            weights, error = _evaluate_portfolio(
                matrix, estimate, estimate - gradient, shrinkage
            )
            if error <= TOLERANCE:
                return weights
        direction = step_scale * _lbfgs_direction(gradient, history)
        trials = estimate[:, None] + direction[:, None] * _STEP_LENGTHS
        trial_grads = compute_gradients(trials)
        # Line search: the objective is convex, so a directional derivative that is negative or
        # only slightly positive indicates a decrease.
        accepted = np.flatnonzero(
            direction @ trial_grads <= -0.05 * direction @ gradient
        )
        step_scale = (
            1.0 if len(accepted) else step_scale * _STEP_LENGTHS[0] / _STEP_LENGTHS[-1]
        )
        if len(accepted):
            history.append(
                (
                    trials[:, accepted[-1]] - estimate,
                    trial_grads[:, accepted[-1]] - gradient,
                )
            )
            estimate = trials[:, accepted[-1]]
            gradient = trial_grads[:, accepted[-1]]
    raise ArithmeticError(f"The risk shares have not settled after {MAX_STEPS} steps.")


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over recent steps and gradient deltas."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def _evaluate_portfolio(
    matrix: ReturnsMatrix,
    estimated_returns: np.ndarray,
    actual_returns: np.ndarray,
    shrinkage: float,
) -> tuple[DataFrame, float]:
    """Return the weights implied by an estimate and the range of their true risk contributions."""
    projected = matrix.project(np.column_stack([estimated_returns, actual_returns]))
    estimated_cov, actual_cov = (
        (1 - shrinkage) * F.col("projections")[i] for i in (0, 1)
    )
    position = F.exp(-F.asinh(estimated_cov / (2 * shrinkage**0.5))) / shrinkage**0.5
    raw_cols = {
        "weight": position / F.col("volatility"),
        "risk_share": position * (shrinkage * position + actual_cov),
    }
    portfolio = materialize(projected.withColumns(raw_cols))
    risk = F.col("risk_share")
    *totals, error = portfolio.agg(
        *map(F.sum, raw_cols), F.max(risk) - F.min(risk)
    ).first()
    normalized_cols = [
        (F.col(name) / total).alias(name) for name, total in zip(raw_cols, totals)
    ]
    return (
        portfolio.select(*SERIES_KEY, "n_returns", "volatility", *normalized_cols),
        error,
    )

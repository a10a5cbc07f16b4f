"""Classify each day as calm or turbulent with a two-state hidden Markov model (HMM).

Each observation is the log ratio of centred rolling volatility to its geometric mean for the
series, which makes instruments comparable. Consecutive non-overlapping windows form the HMM's time
steps. The model is fitted to a histogram of consecutive observation pairs, so fitting cost is
independent of history length. Two regimes are accepted only if they persist: noise also produces
high and low values, but without autocorrelation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from closebook.operators.panel import Panel
from closebook.runtime import materialize

FRAME_ROWS = 11
# With fewer non-zero returns, volatility is too noisy to train on or to label a day turbulent.
MIN_MOVES = 5
# Number of windows on each side of the current one used for smoothing.
CONTEXT_FRAMES = 2
# Minimum value of P(next turbulent | turbulent) - P(next turbulent | calm).
MIN_PERSISTENCE = 0.2

# Bins are on a log scale, so a 100x range in volatility needs fewer than 100 bins.
_BIN_WIDTH = 0.05
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters: state medians, mean absolute deviation and transition probabilities."""

    calm: float
    turbulent: float
    spread: float
    to_turbulent: float
    to_calm: float

    def probability_turbulent(
        self, log_vol: Column, lags: Sequence[Column], leads: Sequence[Column]
    ) -> Column:
        """Apply forward-backward smoothing. Lags and leads are nearest first and may be null."""
        prior_odds = self.to_turbulent / self.to_calm
        odds = (
            self._odds_after(lags)
            * self._odds_after(leads)
            / prior_odds
            * self._evidence(log_vol)
        )
        return 1 - 1 / (1 + odds)

    def _evidence(self, log_vol: Column) -> Column:
        return F.exp(
            (F.abs(log_vol - self.calm) - F.abs(log_vol - self.turbulent)) / self.spread
        )

    def _odds_after(self, log_vols: Sequence[Column]) -> Column:
        """Propagate the turbulent-state odds in either direction (the chain is reversible)."""
        odds = F.lit(self.to_turbulent / self.to_calm)
        for log_vol in reversed(log_vols):
            calm_prob = 1 / (1 + odds * F.coalesce(self._evidence(log_vol), F.lit(1.0)))
            odds = (
                1 / (self.to_calm + calm_prob * (1 - self.to_turbulent - self.to_calm))
                - 1
            )
        return odds


def classify_volatility_regimes(
    returns: Panel, window_size: int = FRAME_ROWS
) -> DataFrame:
    """Return each day's ``regime`` (``calm`` or ``turbulent``) and its supporting metrics.

    Classification is retrospective: it uses both preceding and following days. Days without a
    usable volatility estimate are labelled calm with a null probability. If no persistent regimes
    are found, every day is labelled calm.
    """
    offsets = [window_size * step for step in range(1, CONTEXT_FRAMES + 1)]
    log_vol = F.log("relative_volatility")

    def build_lags_and_leads(series: WindowSpec) -> dict[str, Column]:
        shift_funcs = {"earlier": F.lag, "later": F.lead}
        return {
            name: F.array(*(shift(log_vol, offset).over(series) for offset in offsets))
            for name, shift in shift_funcs.items()
        }

    volatility_panel = with_relative_volatility(returns, window_size)
    context_df = volatility_panel.rolling(
        build_lags_and_leads, preceding=offsets[-1], following=offsets[-1]
    ).rows
    output_cols = [
        *returns.keys,
        "timestamp",
        "daily_return",
        "volatility",
        "relative_volatility",
    ]
    daily_df = materialize(context_df.select(*output_cols, "earlier", "later"))
    lags, leads = (
        [daily_df[name][i] for i in range(CONTEXT_FRAMES)]
        for name in daily_df.columns[-2:]
    )

    model = fit_regimes(daily_df.select(log_vol, leads[0]), window_size)
    fallback_prob = F.when(log_vol.isNotNull(), 0.0)
    probability = (
        model.probability_turbulent(log_vol, lags, leads) if model else fallback_prob
    )
    regime = F.when(F.col("probability_turbulent") > 0.5, "turbulent").otherwise("calm")
    return daily_df.select(
        *output_cols, probability.alias("probability_turbulent"), regime.alias("regime")
    )


def with_relative_volatility(returns: Panel, window_size: int = FRAME_ROWS) -> Panel:
    """Add centred rolling ``volatility`` and its ratio to the geometric mean for the series.

    Returns of exactly 0 are excluded because they indicate a stale price, not a calm market.
    """
    preceding = window_size // 2
    following = (window_size - 1) // 2
    nonzero_return = F.nullif(F.col("daily_return"), F.lit(0.0))

    def compute_volatility(series: WindowSpec) -> dict[str, Column]:
        window = series.rowsBetween(-preceding, following)
        has_min_returns = F.count(nonzero_return).over(window) >= MIN_MOVES
        return {
            "volatility": F.when(
                has_min_returns, F.stddev_samp(nonzero_return).over(window)
            )
        }

    volatility_panel = returns.rolling(
        compute_volatility, preceding=preceding, following=following
    )
    baseline_panel = volatility_panel.with_totals(
        typical_level=F.avg(F.log("volatility"))
    )
    relative_vol = F.try_divide("volatility", F.exp("typical_level"))
    return baseline_panel.with_columns(relative_volatility=relative_vol).drop(
        "typical_level"
    )


def fit_regimes(
    pairs_df: DataFrame, window_size: int = FRAME_ROWS
) -> RegimeModel | None:
    """Fit the HMM to consecutive observation pairs, or return None if one regime is sufficient.

    The regimes must be persistent, and the model must outperform one with the same two states
    drawn independently, as measured by the Bayesian information criterion (BIC).
    """
    bins = [F.round(pairs_df[i] / _BIN_WIDTH) for i in (0, 1)]
    histogram = np.array(
        sorted(pairs_df.dropna().groupBy(*bins).count().collect()), dtype=float
    )
    if len(histogram) < 2:
        return None
    log_vols = histogram[:, :2] * _BIN_WIDTH
    counts = histogram[:, 2]
    frequencies = counts / counts.sum()
    medians, scale, joint_probs = _expectation_maximisation(log_vols, frequencies)

    state_probs = joint_probs.sum(axis=1)
    markov_loglik, independent_loglik = (
        frequencies @ _posterior(log_vols, medians, scale, pair_probs)[1]
        for pair_probs in (joint_probs, np.outer(state_probs, state_probs))
    )
    # Overlapping windows are correlated, so the effective sample size is one pair per window.
    n_effective = counts.sum() / window_size
    to_turbulent = float(joint_probs[0, 1] / state_probs[0])
    to_calm = float(joint_probs[1, 0] / state_probs[1])
    improves_bic = n_effective * (markov_loglik - independent_loglik) > math.log(
        max(n_effective, 2)
    )
    if not improves_bic or 1 - to_turbulent - to_calm < MIN_PERSISTENCE:
        return None
    return RegimeModel(*medians.tolist(), scale, to_turbulent, to_calm)


def _expectation_maximisation(
    log_vols: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, float, np.ndarray]:
    """Estimate the state medians, shared scale and joint probabilities of consecutive states.

    Emissions are modelled with a Laplace distribution for robustness to outliers.
    """
    sort_order = np.argsort(log_vols, axis=None)

    def weighted_quantile(weights: np.ndarray, q: float) -> float:
        cum_weights = weights.ravel()[sort_order].cumsum()
        return log_vols.ravel()[
            sort_order[np.searchsorted(cum_weights, q * cum_weights[-1])]
        ]

    medians = np.array(
        [weighted_quantile(np.repeat(frequencies, 2), q) for q in (0.25, 0.9)]
    )
    scale = 0.2
    joint_probs = np.array([[0.4, 0.1], [0.1, 0.4]])
    prev_loglik = -math.inf
    while True:
        posterior, pair_loglik = _posterior(log_vols, medians, scale, joint_probs)
        if frequencies @ pair_loglik - prev_loglik < _CONVERGENCE_TOLERANCE:
            return medians, scale, joint_probs
        prev_loglik = frequencies @ pair_loglik
        weights = posterior * frequencies[:, None, None]
        joint_probs = (weights.sum(axis=0) + weights.sum(axis=0).T) / 2 + 1e-9
        state_weights = np.stack([weights.sum(axis=2), weights.sum(axis=1)], axis=1)
        medians = np.array(
            [weighted_quantile(state_weights[:, :, state], 0.5) for state in (0, 1)]
        )
        mean_abs_dev = (
            float((state_weights * np.abs(log_vols[:, :, None] - medians)).sum()) / 2
        )
        scale = max(mean_abs_dev, _BIN_WIDTH)


def _posterior(
    log_vols: np.ndarray, medians: np.ndarray, scale: float, joint_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each observation pair's posterior over the four state pairs and its log-likelihood."""
    log_emissions = -np.abs(log_vols[:, :, None] - medians) / scale - math.log(
        2 * scale
    )
    log_joint = (
        log_emissions[:, 0, :, None]
        + log_emissions[:, 1, None, :]
        + np.log(joint_probs)
    )
    pair_loglik = np.logaddexp.reduce(log_joint.reshape(-1, 4), axis=1)
    return np.exp(log_joint - pair_loglik[:, None, None]), pair_loglik

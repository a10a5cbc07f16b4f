"""Tests for market behaviour metrics, using synthetic price data."""

import numpy as np

from closebook.operators.behaviour import (
    compute_composite_levels,
    compute_tail_exposure,
    compute_variance_ratios,
)
from closebook.operators.returns import close_returns, clean_price_history
from tests.support import assert_rows_equal, day, history


def make_returns_df(spark, **closes):
    return close_returns(clean_price_history(history(spark, closes)))


def test_composite_level_does_not_jump_when_constituent_is_added(spark):
    returns = make_returns_df(
        spark, old=[10, 9, 9.9, 9.9], late=[None, None, 5000, 6000]
    )
    levels = compute_composite_levels(returns.rows, by="type").drop(
        "type", "mean_return"
    )
    expected = [
        (day(1), 1, 90.0, -0.1),
        (day(2), 1, 99.0, -0.01),
        (day(3), 2, 108.9, 0.0),
    ]
    assert_rows_equal(levels, expected)


def test_tail_exposure_shows_hedge_gains_on_worst_market_days(spark):
    market_returns = np.where(
        np.arange(41) == 10, -0.1, np.where(np.arange(41) == 30, -0.02, 0.01)
    )
    exposures = {"geared": 3, "plain": 1, "hedge": -1}
    closes = {
        ticker: np.cumprod(1 + beta * market_returns)
        for ticker, beta in exposures.items()
    }
    expected = [
        (ticker, 40, 2, -0.06 * beta, float(beta)) for ticker, beta in exposures.items()
    ]
    assert_rows_equal(
        compute_tail_exposure(make_returns_df(spark, **closes).rows).drop("type"),
        expected,
    )


def test_variance_ratios_distinguish_trend_and_mean_reversion_from_heteroskedastic_random_walk(
    spark,
):
    shocks = np.random.default_rng(0).normal(0, 0.01, 1001)
    log_returns = {
        "trending": shocks[1:] + 0.4 * shocks[:-1],
        "reverting": shocks[1:] - 0.4 * shocks[:-1],
        "random_walk": shocks[1:] * np.repeat([1, 4, 1, 2], 250),
    }
    closes = {
        ticker: np.exp(np.cumsum(series)) for ticker, series in log_returns.items()
    }
    returns = make_returns_df(
        spark, **closes, steady=1.01 ** np.arange(50), short=[1, 2, 1]
    )
    actual = compute_variance_ratios(returns).select("ticker", "behaviour")
    assert_rows_equal(
        actual, [*zip(log_returns, log_returns), ("steady", None), ("short", None)]
    )

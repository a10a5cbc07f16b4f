"""Tests for intraday operators, using synthetic tick feeds with injected bad prints."""

import numpy as np
import pytest

from closebook.operators.intraday import realized_volatility, validate_ticks
from tests.support import assert_rows_equal, day, table


def feed(spark, **prices_by_ticker):
    ticks = [
        (day(0, seconds=second), ticker, float(price), None)
        for ticker, prices in prices_by_ticker.items()
        for second, price in enumerate(prices)
    ]
    return table(
        spark, "vendor_ticks", [(row_id, *tick) for row_id, tick in enumerate(ticks)]
    )


def test_flags_bad_prints_but_not_real_price_moves(spark):
    low_vol, high_vol = 100 + np.random.default_rng(0).normal(size=(2, 300)) * [
        [0.05],
        [2],
    ]
    for prices in (low_vol, high_vol):
        prices[[50, 100, 101]] += 3
        prices[200:] *= 1.5
    ticks = feed(
        spark, quiet=[*low_vol, 0], lively=high_vol, frozen=[5] * 9 + [5.01] + [5] * 9
    )
    duplicate_tick = ticks.where("row_id = 7").selectExpr(
        "999 AS row_id", "* EXCEPT (row_id)"
    )
    assert_rows_equal(
        validate_ticks(ticks.union(duplicate_tick))
        .where("verdict != 'ok'")
        .select("row_id", "verdict"),
        [
            *((row_id, "bad_print") for row_id in (50, 100, 101)),
            (300, "unusable"),
            (999, "resent"),
        ],
    )


def test_separates_noise_and_jumps_from_volatility(spark):
    rng = np.random.default_rng(1)
    prices = 100 * np.exp(np.cumsum(rng.normal(0, 0.02 / 100, 10_000)))
    noisy_prices = prices * np.exp(rng.normal(0, 0.0002, len(prices)))
    prices_with_jump = prices * np.where(np.arange(len(prices)) < 5000, 1, 1.04)
    rows = realized_volatility(
        feed(spark, noisy=noisy_prices, jumping=prices_with_jump)
    ).collect()
    stats_by_ticker = {row.ticker: row for row in rows}
    assert (
        stats_by_ticker["noisy"].realized_volatility > 0.03
        and stats_by_ticker["noisy"].jump_share < 0.05
    )
    assert stats_by_ticker["noisy"].denoised_volatility == pytest.approx(0.02, rel=0.1)
    assert stats_by_ticker["jumping"].jump_share == pytest.approx(0.8, abs=0.05)

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from closebook.operators import market, metrics, report, risk
from closebook.operators.matrix import returns_wide
from closebook.operators.panel import Panel
from closebook.operators.returns import (
    close_returns,
    clean_price_history,
    staged_returns,
)
from tests.support import NAN, assert_rows_equal, day, history, table, values

PRICES = [100, 110, 99, 99, 118.8, 59.4, 89.1, 89.1, 98.01]


def make_returns_df(spark, closes):
    return close_returns(clean_price_history(history(spark, closes)))


def make_staged_returns_df(spark, prices):
    return staged_returns(
        history(spark, {"A": prices}).withColumnRenamed("close", "price")
    )


def approx_values_by_timestamp(df, col_name):
    return pytest.approx(values(df.orderBy("timestamp"), col_name), abs=1e-6)


def test_rolling_metrics_include_zero_first_return_and_partial_windows(spark):
    df = metrics.rolling_metrics(make_staged_returns_df(spark, PRICES[:5]))
    assert approx_values_by_timestamp(df, "daily_return") == [0, 0.1, -0.1, 0, 0.2]
    assert approx_values_by_timestamp(df, "rolling_avg_mo") == [0, 0.05, 0, 0, 0.04]
    assert approx_values_by_timestamp(df, "rolling_volatility_mo") == [
        None,
        0.070711,
        0.1,
        0.08165,
        0.114018,
    ]
    assert approx_values_by_timestamp(df, "trend") == [
        "flat",
        "up",
        "down",
        "flat",
        "up",
    ]


def test_return_is_null_after_zero_price_and_zero_for_missing_price(spark):
    df = make_staged_returns_df(spark, [10, 0, 5, NAN, 5, -5]).rows
    assert approx_values_by_timestamp(df, "daily_return") == [0, -1, None, 0, 0, -2]


def test_rolling_metrics_exclude_days_with_only_null_returns_in_window(spark):
    assert (
        metrics.rolling_metrics(make_staged_returns_df(spark, [0] * 25)).count() == 20
    )


def test_analytics_match_pandas(spark):
    rng = random.Random(3)
    closes = PRICES + [None] + [rng.uniform(50, 150) for _ in range(30)]
    close = pd.Series(closes, dtype=float)
    daily_return = close / close.shift() - 1
    window = daily_return.rolling(7)
    expected = {
        "daily_return": daily_return,
        "rolling_avg": close.rolling(7).mean(),
        "rolling_volatility": window.std(),
        "z_score": (daily_return - window.mean()) / window.std(),
        "drawdown": close / close.cummax() - 1,
    }
    panel = risk.with_rolling_average(make_returns_df(spark, {"A": closes}))
    df = risk.with_drawdown(risk.with_volatility(panel)).rows.orderBy("timestamp")
    pd.testing.assert_frame_equal(
        df.select(*expected).toPandas(), pd.DataFrame(expected)
    )


def test_sharpe_ratio_requires_nonzero_return_variance(spark):
    closes = {
        "A": PRICES,
        "scaled": [-3 * price for price in PRICES],
        "flat": [5] * 4,
        "one": [1],
    }
    ratios_df = risk.sharpe_ratios(make_returns_df(spark, closes).rows).drop("type")
    assert_rows_equal(
        ratios_df,
        [("A", 8, 0.132731), ("scaled", 8, 0.132731), ("flat", 3, None)],
        1e-5,
    )


def test_volatility_percentile_uses_average_rank_for_ties(spark):
    latest_df = risk.latest_risk(
        make_returns_df(spark, {"tied": PRICES, "ended": [*PRICES, None]})
    )
    percentiles_df = latest_df.select("ticker", "n_values", "volatility_pctile")
    assert_rows_equal(percentiles_df, [("tied", 2, 75.0), ("ended", 2, None)])


@pytest.mark.parametrize("decay", [0.94, 0.01])
def test_decayed_volatility_matches_ewma_recurrence_across_blocks(spark, decay):
    rng = random.Random(5)
    closes = [rng.uniform(90, 110) for _ in range(8000)]
    closes[95:205] = [100.0] * 110
    returns = [current / previous - 1 for previous, current in zip(closes, closes[1:])]
    variance, expected = returns[0] ** 2, []
    for daily_return in returns:
        variance = decay * variance + (1 - decay) * daily_return**2
        expected.append(variance**0.5)
    df = risk.decayed_volatility(make_returns_df(spark, {"A": closes}), decay).orderBy(
        "timestamp"
    )
    assert values(df, "volatility") == pytest.approx(expected, rel=1e-10, abs=0)


def test_drawdown_episodes_start_at_the_last_peak(spark):
    panel = clean_price_history(
        history(spark, {"A": [10, 10, 8, 0, 8, 9, 10, 5], "up": [1, 2, 3]})
    )
    assert_rows_equal(
        risk.drawdown_episodes(panel).drop("type", "ticker"),
        [
            (day(1), 10.0, day(2), -0.2, 3, day(6)),
            (day(6), 10.0, day(7), -0.5, 1, None),
        ],
    )


def test_tied_monthly_returns_share_a_rank(spark):
    last_closes = {"best": 30, "tie_a": 20, "tie_b": 20, "worst": 5}
    closes = {ticker: [10] * 26 + [close] for ticker, close in last_closes.items()} | {
        "new": [None] * 26 + [1]
    }
    february_df = market.monthly_performance(
        clean_price_history(history(spark, closes))
    ).where("month = '2025-02-01'")
    assert dict(february_df.select("ticker", "return_rank").collect()) == {
        "best": 1,
        "tie_a": 2,
        "tie_b": 2,
        "worst": 4,
        "new": None,
    }


def test_scorecard_excludes_stale_constant_and_short_series(spark):
    closes = {"A": PRICES, "closed": PRICES[:8], "frozen": [7] * 9}
    closes["short"] = [None, None, *PRICES[:7]]
    catalog_df = table(spark, "instruments", [("A", "Alpha", None, "index", None)])
    scorecard_df = report.format_scorecard(
        report.daily_scorecard(make_returns_df(spark, closes), catalog_df)
    )
    assert [
        row.asDict() for row in report.with_display_headers(scorecard_df).collect()
    ] == [
        {
            "type": "index",
            "Ticker": "A",
            "Name": "Alpha",
            "Daily Return": "10.00%",
            "Sharpe Ratio": "0.13",
            "Z-Score": "0.24",
            "Volatility Percentile": "75.00",
            "shade": "gain",
        }
    ]


@pytest.mark.parametrize("segment_width", [2, 100])
def test_wide_returns_preserve_missing_values_as_nulls(spark, segment_width):
    closes = {"a": [1], "b": [1, 2, 1], "c": [1], "d": [1], "e.f": [1, 3], "g": [1]}
    wide = returns_wide(make_returns_df(spark, closes), segment_width)
    assert values(wide.labels.orderBy("position"), "ticker") == list(closes)
    assert values(wide.matrix.orderBy("timestamp"), "returns") == [
        [None] * 6,
        [None, 1.0, None, None, 2.0, None],
        [None, -0.5, None, None, None, None],
    ]


def test_wide_returns_reject_duplicate_timestamps(spark):
    df = history(spark, {"a": [1]}).withColumn("daily_return", F.lit(0.1))
    with pytest.raises(Exception, match="two rows for one timestamp"):
        returns_wide(Panel.of(df.union(df))).matrix.collect()

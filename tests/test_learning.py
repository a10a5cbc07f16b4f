"""Evaluate the ML models on held-out rows or on synthetic data with known structure."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebook.learning.next_trend import predict_next_trend
from closebook.learning.regimes import fit_regimes, classify_volatility_regimes
from closebook.learning.risk_groups import cluster_risk_profiles
from closebook.learning.suspect_ticks import score_suspect_ticks
from closebook.learning.volatility_forecast import forecast_volatility
from closebook.operators.returns import close_returns, clean_price_history
from closebook.queries import learned
from closebook.queries.learned_sql import (
    RISK_PROFILES,
    TREND_OUTCOMES,
    VOLATILITY_OUTCOMES,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    history,
    run_sql,
    table,
    values,
)


def make_returns_df(spark, returns_by_ticker):
    closes = {
        ticker: 100 * np.cumprod([1, *(1 + series)])
        for ticker, series in returns_by_ticker.items()
    }
    return close_returns(clean_price_history(history(spark, closes)))


def log_loss(predictions):
    return -np.mean(
        [math.log(prob if is_up else 1 - prob) for is_up, prob in predictions]
    )


def test_volatility_forecast_beats_last_week_baseline(spark, data_dir):
    df = learned.forecast_volatility(spark, data_dir)
    assert_matches_sql(df.drop("forecast"), data_dir, VOLATILITY_OUTCOMES)
    pdf = df.toPandas()
    assert np.isfinite(pdf.forecast).all() and (pdf.forecast >= 0).all()
    mse = pdf[["forecast", "recent"]].sub(pdf.actual, axis=0).pow(2).mean()
    assert mse.forecast < 0.9 * mse.recent


def test_trend_model_log_loss_is_no_worse_than_per_trend_base_rate(spark, data_dir):
    rows = learned.predict_next_trend(spark, data_dir).collect()
    outcomes = run_sql(data_dir, TREND_OUTCOMES)[1]
    assert_rows_equal([row[:-1] for row in rows], [row[:-1] for row in outcomes])
    assert all(0 < row.probability_up < 1 for row in rows)
    model_loss, baseline_loss = (
        log_loss(row[-2:] for row in result if row[-2] is not None)
        for result in (rows, outcomes)
    )
    assert model_loss <= 1.01 * baseline_loss


@pytest.mark.parametrize(
    "model, output",
    [(forecast_volatility, "forecast"), (predict_next_trend, "probability_up")],
)
def test_predictions_have_no_lookahead_bias(spark, model, output):
    returns = np.random.default_rng(0).normal(0, 0.01, 300)
    perturbed_returns = np.concatenate([returns[:250], 5 * np.abs(returns[250:])])
    original_rows, perturbed_rows = (
        model(make_returns_df(spark, {"A": series}), day(250).date())
        .where(F.col("timestamp").cast("date") == day(250).date())
        .select(output)
        .collect()
        for series in (returns, perturbed_returns)
    )
    assert len(original_rows) == 1
    assert_rows_equal(original_rows, perturbed_rows)


def test_models_fall_back_to_baseline_without_training_data(spark):
    returns = make_returns_df(
        spark, {"A": np.random.default_rng(0).normal(0, 0.01, 30)}
    )
    forecasts = forecast_volatility(returns, day(0).date()).collect()
    assert len(forecasts) == 11 and all(row.forecast == row.recent for row in forecasts)
    assert set(
        values(predict_next_trend(returns, day(0).date()), "probability_up")
    ) == {0.5}


def test_single_training_row_shifts_predictions_slightly(spark):
    returns = make_returns_df(
        spark, {"A": np.random.default_rng(0).normal(0, 0.01, 40)}
    )
    forecasts = forecast_volatility(returns, day(28).date()).collect()
    assert all(0 < abs(row.forecast - row.recent) < 0.01 for row in forecasts)
    probabilities = values(predict_next_trend(returns, day(3).date()), "probability_up")
    assert len(set(probabilities)) > 3 and all(
        0.25 < prob < 0.75 for prob in probabilities
    )


def test_models_handle_constant_prices(spark):
    returns = make_returns_df(spark, {"A": np.zeros(300)})
    assert set(values(forecast_volatility(returns, day(250).date()), "forecast")) == {
        0.0
    }
    probabilities = values(
        predict_next_trend(returns, day(250).date()), "probability_up"
    )
    assert all(0 < prob < 0.05 for prob in probabilities)


def test_risk_clusters_are_compact_and_ordered_by_volatility(spark, data_dir):
    df = learned.cluster_risk_profiles(spark, data_dir)
    assert_matches_sql(df.drop("cluster"), data_dir, RISK_PROFILES)
    pdf = df.toPandas()
    features = pdf[["mean_return", "volatility"]]
    standardized = (features - features.mean()) / features.std()
    centroids = standardized.groupby(pdf.cluster).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.volatility.is_monotonic_increasing
    )
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.cluster).mean() >= 0.98
    assert (
        squared_distances[pdf.index, pdf.cluster].sum()
        <= 0.5 * (standardized**2).sum().sum()
    )


def test_few_distinct_profiles_get_one_cluster_each(spark):
    base = np.tile([0.01, -0.01], 15)
    returns_by_ticker = {"wild": 9 * base, "mild": base, "twin": base, "new": base[:5]}
    returns = make_returns_df(spark, returns_by_ticker)
    clusters_df = cluster_risk_profiles(returns.rows).select("ticker", "cluster")
    assert dict(clusters_df.collect()) == {"mild": 0, "twin": 0, "wild": 1}


def test_recovers_synthetic_regimes_regardless_of_baseline_volatility(spark):
    rng = np.random.default_rng(1)
    is_turbulent = np.arange(600) // 150 % 2 == 1
    returns = {
        f"T{scale}": rng.normal(0, scale * np.where(is_turbulent, 3, 1))
        for scale in (0.001, 0.005, 0.02)
    }
    rows = classify_volatility_regimes(
        make_returns_df(spark, returns | {"frozen": np.zeros(600)})
    ).collect()
    assert len(rows) == 4 * 601
    assert {row[-2:] for row in rows if row.ticker == "frozen"} == {(None, "calm")}
    is_correct = [
        (row.regime == "turbulent") == is_turbulent[(row.timestamp - day(1)).days]
        for row in rows
        if row.ticker != "frozen"
    ]
    assert np.mean(is_correct) > 0.9


def test_fit_regimes_returns_none_for_constant_level(spark):
    assert (
        fit_regimes(spark.range(5).selectExpr("0.2D AS level", "0.2D AS next")) is None
    )


@pytest.mark.parametrize("tails", [3, 100], ids=["heavy tails", "normal"])
def test_constant_volatility_noise_has_no_turbulent_days(spark, tails):
    noise = 0.005 * np.random.default_rng(3).standard_t(tails, (30, 500))
    returns = make_returns_df(
        spark, {f"T{i}": series for i, series in enumerate(noise)}
    )
    assert set(values(classify_volatility_regimes(returns), "regime")) == {"calm"}


def test_assigns_regime_to_every_day(spark, data_dir, awkward_dir):
    df = learned.volatility_regimes(spark, data_dir)
    days_sql = """SELECT DISTINCT type, ticker, timestamp FROM price_history
              WHERE ticker IS NOT NULL AND timestamp IS NOT NULL"""
    assert_matches_sql(df.select("type", "ticker", "timestamp"), data_dir, days_sql)
    means = dict(df.groupBy("regime").avg("relative_volatility").collect())
    if data_dir == awkward_dir:
        # The random walks in the edge-case dataset have constant volatility.
        assert list(means) == ["calm"]
    else:
        assert means["calm"] < 1 < means["turbulent"]


def test_injected_bad_ticks_rank_first(spark):
    # Synthetic data: generate two clean feeds, then inject bad ticks.
    rng, ticks = np.random.default_rng(2), []
    for ticker, volatility in (("quiet", 0.001), ("lively", 0.03)):
        for minute in range(200):
            daily_return = float(rng.normal(0, volatility))
            timestamp = str(day(1, minutes=minute))
            ticks.append(
                [
                    len(ticks),
                    timestamp,
                    ticker,
                    100 * (1 + daily_return),
                    daily_return,
                    "index",
                ]
            )
    ticks[50][3] *= 10
    ticks[100][4] = 0.2
    ticks[150][3:5] = 104.0, 0.04
    ticks[350][3:5] = 104.0, 0.04
    ticks[360][3:5] = 1000.0, 9.0
    closes_df = history(spark, {"quiet": [100], "lively": [1000]}).withColumnRenamed(
        "close", "price"
    )

    scored_df = score_suspect_ticks(table(spark, "raw_prices", ticks), closes_df)
    suspects_df = scored_df.where("is_suspect").select(
        "suspect_rank", "row_id", "reason"
    )
    assert_rows_equal(
        suspects_df, [(1, 50, "price"), (2, 100, "return"), (3, 150, "price")]
    )
    assert set(values(scored_df, "row_id")) == set(range(400)) - {360}


def test_bad_stored_close_does_not_flag_single_daily_tick(spark):
    ticks = [(n, str(day(n)), "A", 100.0, 0.0, "index") for n in range(1, 40)]
    closes_df = history(spark, {"A": [100, 1000] + [100] * 38}).withColumnRenamed(
        "close", "price"
    )
    scored_df = score_suspect_ticks(table(spark, "raw_prices", ticks), closes_df)
    assert not any(values(scored_df, "is_suspect"))


def test_suspect_ticks_are_rare_and_ranked_by_score(spark, data_dir):
    pdf = learned.score_suspect_ticks(spark, data_dir).toPandas()
    assert pdf.row_id.is_unique and np.isfinite(pdf.score).all()
    assert pdf.is_suspect.mean() < 0.1
    ranked_pdf = pdf.dropna(subset="suspect_rank").sort_values("suspect_rank")
    assert list(ranked_pdf.suspect_rank) == list(range(1, pdf.is_suspect.sum() + 1))
    assert ranked_pdf.score.is_monotonic_decreasing

"""Tests for correlations and derived analytics against brute-force pandas and NumPy references."""

import itertools
import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from closebook.operators import graph, similar_pairs, structure
from closebook.operators.correlation import (
    TileSize,
    correlation_matrix,
    cross_asset_peers,
    pack_series,
    compute_pair_correlations,
)
from closebook.operators.factor import leading_eigenpair, market_factor_loadings
from closebook.operators.kernels import PairFilter, thin_edges, tile_moments
from closebook.operators.panel import Panel
from closebook.operators.risk_parity import risk_parity_weights
from closebook.operators.similar_pairs import (
    approx_correlated_pairs,
    required_hash_tables,
    build_window_test,
)
from closebook.queries import correlations, reporting
from closebook.queries.correlations_sql import ALL_CORRELATED_PAIRS
from closebook.queries.inputs_sql import HISTORY_CTES
from tests.support import assert_rows_equal, day, create_df, run_sql

TILE_SIZES = [TileSize(), TileSize(series=4), TileSize(series=4, times=16)]
EDGES_SCHEMA = "type string, ticker_a string, ticker_b string, cost int"


def make_panel(spark, **returns_by_class):
    """Build a Panel from one pandas DataFrame of returns (days x tickers) per asset class."""
    rows = [
        (
            asset_class,
            ticker,
            day(day_offset),
            None if np.isnan(value) else float(value),
        )
        for asset_class, returns_pdf in returns_by_class.items()
        for ticker, series in returns_pdf.items()
        for day_offset, value in enumerate(series)
    ]
    schema = "type string, ticker string, timestamp timestamp_ntz, daily_return double"
    return Panel.of(create_df(spark, rows, schema))


def make_ragged_returns(n_tickers, n_days, seed=0):
    rng = np.random.default_rng(seed)
    market = rng.normal(size=(n_days, 1)) * rng.uniform(-1, 3, n_tickers)
    returns = 0.01 * (market + rng.normal(size=(n_days, n_tickers)))
    returns[rng.random(returns.shape) < 0.15] = np.nan
    return pd.DataFrame(returns).add_prefix("T")


def pearson(a, b):
    overlap = a.notna() & b.notna()
    a, b = a[overlap], b[overlap]
    has_variance = a.nunique() > 1 and b.nunique() > 1
    return len(a), float(np.corrcoef(a, b)[0, 1]) if has_variance else None


def kruskal(edges):
    """Return the spanning forest and node-to-component map for sorted (type, source, target, ...) edges."""
    components, forest = {}, []
    for edge in edges:
        a, b = (
            components.setdefault((edge[0], node), {(edge[0], node)})
            for node in edge[1:3]
        )
        if a is not b:
            a |= b
            components.update(dict.fromkeys(b, a))
            forest.append(edge)
    return forest, components


def reference_leading_factor(asset_class, returns_pdf):
    returns_pdf = returns_pdf.loc[
        :, (returns_pdf.count() >= 20) & (returns_pdf.nunique() > 1)
    ]
    matrix = (
        ((returns_pdf - returns_pdf.mean()) / returns_pdf.std()).fillna(0).to_numpy()
    )
    _, singular_values, vectors = np.linalg.svd(matrix, full_matrices=False)
    loadings = vectors[0] * np.sign(vectors[0].sum())
    variance_share = float(singular_values[0] ** 2 / (matrix**2).sum())
    return [
        (asset_class, ticker, float(value), variance_share)
        for ticker, value in zip(returns_pdf, loadings)
    ]


def make_full_tile():
    """Build a tile of two default-size blocks, with one series constant where it overlaps the other block."""
    n_series = 2 * TileSize().series
    n_times = TileSize().times
    returns = np.random.default_rng(5).normal(size=(n_series, n_times))
    is_a = np.arange(n_series) < n_series // 2
    returns[0], returns[0, 0], returns[~is_a, 0] = 1, 0, np.nan
    columns = {
        "type": ["index"] * n_series,
        "period": [0] * n_series,
        "ticker": [f"T{i}" for i in range(n_series)],
        "values": pa.ListArray.from_arrays(
            np.arange(n_series + 1) * n_times, returns.ravel()
        ),
        "is_whole": [True] * n_series,
    }
    return pa.table({**columns, "is_a": is_a, "is_b": ~is_a})


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def load_plausible_returns(data_dir):
    statement = f"""WITH {HISTORY_CTES}
        SELECT type, ticker, timestamp, daily_return FROM changes WHERE abs(daily_return) <= 0.5"""
    rows = pd.DataFrame(run_sql(data_dir, statement)[1])
    return {
        asset_class: group.pivot(index=2, columns=1, values=3)
        for asset_class, group in rows.groupby(0)
    }


@pytest.mark.parametrize("tile", TILE_SIZES)
def test_correlation_matrix_is_independent_of_tile_size(spark, tile):
    returns_pdf = make_ragged_returns(8, 60)
    is_early = returns_pdf.index < 30
    returns_pdf["early"], returns_pdf["late"] = returns_pdf["T0"].where(
        is_early
    ), returns_pdf["T1"].where(~is_early)
    returns_pdf["constant"], returns_pdf["empty"] = 0.1, np.nan
    returns_pdf["constant_early"] = returns_pdf["T2"].mask(is_early, 0.3)
    returns_pdf["nearly_constant_early"] = returns_pdf["T3"].mask(
        is_early, 0.3 + 1e-6 * returns_pdf["T4"]
    )
    returns_pdf["extreme"] = returns_pdf["T5"].mask(returns_pdf.index == 40, 1e9)
    expected = [
        ("index", a, b, *pearson(returns_pdf[a], returns_pdf[b]))
        for a in returns_pdf
        for b in returns_pdf
    ]
    assert_rows_equal(
        correlation_matrix(make_panel(spark, index=returns_pdf), tile), expected
    )


def test_tile_moments_does_not_copy_input_tile():
    tile = make_full_tile()
    pairs, peak_bytes = measure_peak_memory(lambda: tile_moments(tile, None))
    assert len(pairs) == TileSize().series ** 2
    assert peak_bytes < tile.nbytes + pairs.nbytes


@pytest.fixture(scope="module")
def wide_dir(spark, awkward_dir, tmp_path_factory):
    """Create a dataset directory with one week of closes for enough series to fill one block."""
    dataset_dir = tmp_path_factory.mktemp("wide")
    closes = 100 + np.random.default_rng(7).normal(size=(TileSize().series, 7))
    rows = [
        (row_id, "index", day(day_offset), f"T{series_id}", float(close))
        for row_id, ((series_id, day_offset), close) in enumerate(
            np.ndenumerate(closes)
        )
    ]
    schema = "row_id bigint, type string, timestamp timestamp_ntz, ticker string, close double"
    create_df(spark, rows, schema).write.parquet(f"{dataset_dir}/price_history.parquet")
    catalog = spark.read.parquet(f"{awkward_dir}/instruments.parquet")
    catalog.write.parquet(f"{dataset_dir}/instruments.parquet")
    return str(dataset_dir)


@pytest.mark.parametrize(
    "query",
    [
        reporting.correlation_heatmap_cells,
        reporting.export_price_analytics,
        reporting.build_daily_report,
    ],
)
def test_full_tile_pairs_are_computed_in_bounded_batches(
    spark, wide_dir, monkeypatch, query
):
    n_series = TileSize().series
    n_pairs, n_oversized_batches = (spark.sparkContext.accumulator(0) for _ in range(2))

    def tile_moments_spy(tile, pair_filter):
        pairs = tile_moments(tile, pair_filter)
        n_pairs.add(len(pairs))
        n_oversized_batches.add(len(pairs) > n_series**2 // 4)
        return pairs

    monkeypatch.setattr(
        "closebook.operators.correlation.tile_moments", tile_moments_spy
    )
    monkeypatch.setattr("closebook.operators.correlation._block_count", lambda *_: 1)
    query(spark, wide_dir).write.format("noop").mode("overwrite").save()
    assert (n_pairs.value, n_oversized_batches.value) == (
        n_series * (n_series + 1) // 2,
        0,
    )


@pytest.mark.parametrize("blocks", [1, 2])
def test_tile_strips_cover_full_correlation_matrix(spark, monkeypatch, blocks):
    monkeypatch.setattr(
        "closebook.operators.correlation._block_count", lambda *_: blocks
    )
    returns_pdf = make_ragged_returns(300 * blocks, 16)
    cells = (
        correlation_matrix(make_panel(spark, index=returns_pdf)).toArrow().to_pandas()
    )
    matrix = cells.pivot(index="ticker_a", columns="ticker_b", values="correlation")
    np.testing.assert_allclose(
        matrix.loc[returns_pdf.columns, returns_pdf.columns],
        returns_pdf.corr(),
        atol=1e-12,
    )


@pytest.mark.parametrize(
    "query",
    [
        reporting.correlation_heatmap_cells,
        reporting.export_price_analytics,
        reporting.build_daily_report,
        correlations.correlation_spanning_tree,
    ],
)
def test_tiles_are_passed_to_python_as_float64_matrices(
    spark, awkward_dir, monkeypatch, query
):
    n_tiles, n_matrices = (spark.sparkContext.accumulator(0) for _ in range(2))

    def tile_moments_spy(tile, pair_filter):
        element_types = [
            field.type.value_type
            for field in tile.schema
            if pa.types.is_list(field.type)
        ]
        n_tiles.add(1)
        n_matrices.add(element_types == [pa.float64()])
        return tile_moments(tile, pair_filter)

    monkeypatch.setattr(
        "closebook.operators.correlation.tile_moments", tile_moments_spy
    )
    query(spark, awkward_dir).collect()
    assert n_matrices.value == n_tiles.value > 0


@pytest.mark.parametrize("tile", TILE_SIZES)
def test_cross_asset_peers_are_independent_of_tile_size(spark, tile):
    returns_pdf = make_ragged_returns(16, 60)
    indices = returns_pdf.iloc[:, :6]
    commodities = returns_pdf.iloc[:, 6:].copy()
    commodities["T0"], commodities["mirror"] = returns_pdf["T0"], -returns_pdf["T0"]
    expected = []
    for index in indices:
        pairs = [
            (ticker, *pearson(indices[index], commodities[ticker]))
            for ticker in commodities
        ]
        pairs.sort(key=lambda pair: (-round(abs(pair[2]), 9), pair[0]))
        expected += [(index, rank, *pair) for rank, pair in enumerate(pairs[:3], 1)]
    panel = make_panel(spark, index=indices, commodity=commodities)
    assert_rows_equal(cross_asset_peers(panel, tile=tile), expected)


@pytest.mark.parametrize("tile", [TileSize(series=32), TileSize()])
def test_lsh_has_high_recall_and_no_false_positives(spark, tile):
    rng = np.random.default_rng(2)
    factors = np.repeat(rng.normal(size=(90, 200)), 2, axis=1)
    factors[:, :40] = factors[:, [0]]
    returns = 0.01 * (2.1 * factors + rng.normal(size=factors.shape))
    returns[rng.random(returns.shape) < 0.08] = np.nan
    returns_pdf = pd.DataFrame(returns).add_prefix("T")
    matrix = returns_pdf.corr(min_periods=60).stack()
    expected_pairs = {(a, b) for a, b in matrix[matrix >= 0.8].index if a < b}

    actual = approx_correlated_pairs(
        make_panel(spark, index=returns_pdf), cell_series=32, tile=tile
    )
    rows = actual.collect()
    pairs = {(row.ticker_a, row.ticker_b) for row in rows}
    assert pairs <= expected_pairs and len(pairs) >= 0.95 * len(expected_pairs) > 400
    assert_rows_equal(
        rows,
        [("index", a, b, *pearson(returns_pdf[a], returns_pdf[b])) for a, b in pairs],
    )


@pytest.mark.parametrize("moving", [0, 2])
def test_lsh_handles_many_constant_series(spark, moving):
    returns_pdf = pd.DataFrame(np.zeros((70, 200))).add_prefix("T")
    returns_pdf.iloc[:, :moving] += np.sin(np.arange(70))[:, None] * np.ones(moving)
    actual = approx_correlated_pairs(
        make_panel(spark, index=returns_pdf), cell_series=8
    )
    assert_rows_equal(actual, [("index", "T0", "T1", 70, 1.0)] if moving else [])


def test_lsh_finds_pairs_with_short_or_sparse_overlap_in_long_history(spark):
    rng = np.random.default_rng(3)
    full_returns = rng.normal(size=(320, 150))
    partial_returns = 0.85 * full_returns + 0.53 * rng.normal(size=full_returns.shape)
    days = np.arange(320)[:, None]
    listed_at = rng.integers(0, 255, 100)
    partial_returns[:, :100][(days < listed_at) | (days >= listed_at + 65)] = np.nan
    partial_returns[:, 100:][rng.random((320, 50)) > 0.25] = np.nan
    returns_pdf = pd.DataFrame(
        0.01 * np.hstack([full_returns, partial_returns])
    ).add_prefix("T")
    matrix = returns_pdf.corr(min_periods=60).stack()
    expected_pairs = {(a, b) for a, b in matrix[matrix >= 0.8].index if a < b}
    rows = approx_correlated_pairs(
        make_panel(spark, index=returns_pdf), cell_series=16
    ).collect()
    pairs = {(row.ticker_a, row.ticker_b) for row in rows}
    assert pairs <= expected_pairs and len(pairs) >= 0.95 * len(expected_pairs) > 120


def test_candidates_exclude_pairs_with_disjoint_calendars(spark):
    returns_pdf = pd.DataFrame(np.full((280, 40), np.nan)).add_prefix("T")
    calendars = [range(70), range(70, 140), range(140, 280, 2), range(141, 280, 2)]
    for i in range(40):
        returns_pdf.iloc[calendars[i % 4], i] = np.sin(np.arange(70))
    window_test = build_window_test(0.8, 60)
    periods = similar_pairs._pack_returns_by_period(
        make_panel(spark, index=returns_pdf), 60
    )
    windows = similar_pairs._windows(periods, window_test)
    pairs = similar_pairs.find_candidate_pairs(
        windows, window_test, 0.01, 8, TileSize()
    )
    same_calendar_pairs = [
        (a, b) for a, b in itertools.combinations(range(40), 2) if a % 4 == b % 4
    ]
    assert_rows_equal(
        pairs,
        [("index", *sorted(f"T{n}" for n in pair)) for pair in same_calendar_pairs],
    )


def test_hash_table_count_grows_sublinearly_with_bucket_count():
    n_tables_small, n_tables_large = (
        required_hash_tables(build_window_test(0.8, 60), bits, 0.01) for bits in (4, 14)
    )
    assert n_tables_large < 200 * n_tables_small


def test_window_shuffle_replication_is_constant_while_buckets_fit_in_a_task():
    window_test = build_window_test(0.8, 60)
    small_params, large_params = (
        similar_pairs.choose_lsh_params(window_test, size, 0.01)
        for size in (5_000, 900_000)
    )
    assert small_params[0] == large_params[0]
    assert (
        required_hash_tables(window_test, large_params[0].bits, 0.01, large_params[1])
        <= large_params[0].tables
    )


@pytest.mark.parametrize("bucket_series", [16, similar_pairs.SERIES_PER_BUCKET])
def test_candidates_exclude_pairs_correlated_in_only_one_window(spark, bucket_series):
    returns = np.random.default_rng(6).normal(size=(144, 60))
    returns[:48, :30], returns[:, 30:] = returns[:48, [0]], returns[:, [30]]
    panel = make_panel(spark, index=pd.DataFrame(0.01 * returns).add_prefix("T"))
    window_test = build_window_test(0.8, 60)
    windows = similar_pairs._windows(
        similar_pairs._pack_returns_by_period(panel, 60), window_test
    )
    pairs = similar_pairs.find_candidate_pairs(
        windows, window_test, 0.01, 1, TileSize(series=7), bucket_series
    )
    identical_pairs = itertools.combinations(range(30, 60), 2)
    assert_rows_equal(pairs, [("index", f"T{a}", f"T{b}") for a, b in identical_pairs])


def test_candidates_exclude_fully_observed_pairs_below_threshold(spark):
    noise = np.random.default_rng(9).normal(size=(96, 2))
    factor, residual = np.linalg.qr(noise - noise.mean(axis=0))[0].T
    below_threshold = 0.77 * factor + np.sqrt(1 - 0.77**2) * residual
    returns_pdf = 0.1 * pd.DataFrame({"A": factor, "B": factor, "C": below_threshold})
    window_test = build_window_test(0.8, 60)
    periods = similar_pairs._pack_returns_by_period(
        make_panel(spark, index=returns_pdf), 60
    )
    windows = similar_pairs._windows(periods, window_test)
    pairs = similar_pairs.find_candidate_pairs(
        windows, window_test, 0.01, 8, TileSize()
    )
    assert_rows_equal(pairs, [("index", "A", "B")])


def test_series_are_packed_by_period_and_windows_span_period_boundaries(spark):
    returns_pdf = make_ragged_returns(2, 780)
    returns_pdf.iloc[100:300, 1] = np.nan
    window_test = build_window_test(0.8, 60)
    periods = similar_pairs._pack_returns_by_period(
        make_panel(spark, index=returns_pdf), 60
    )
    assert periods.count() == 2 * 3

    offsets = np.r_[: 2 * window_test.length, -window_test.length : 0]
    slices = {
        (ticker, window): returns_pdf[ticker]
        .to_numpy()
        .take(window * window_test.step + offsets, mode="wrap")
        for ticker, window in itertools.product(
            returns_pdf, range(len(returns_pdf) // window_test.step)
        )
    }
    expected = [
        (*key, values)
        for key, values in slices.items()
        if np.isfinite(values[: window_test.length]).any()
    ]
    windows = similar_pairs._windows(periods, window_test).select(
        "ticker", "window", "values"
    )
    np.testing.assert_equal(sorted(map(tuple, windows.collect())), expected)


def test_approx_correlated_pairs_match_exact_sql_on_sample_data(spark, data_root):
    expected = run_sql(f"{data_root}/sf0.01", ALL_CORRELATED_PAIRS)[1]
    assert expected
    assert_rows_equal(
        correlations.approx_correlated_pairs(spark, f"{data_root}/sf0.01"), expected
    )


@pytest.mark.parametrize("task_edges", [12, 1000])
def test_forest_and_components_with_and_without_distributed_steps(spark, task_edges):
    rng = random.Random(4)
    tickers = [f"N{i:02}" for i in range(40)]
    chain = [
        ("index", a, b, cost)
        for cost, (a, b) in enumerate(itertools.pairwise(tickers[:12]))
    ]
    pairs = rng.sample(list(itertools.combinations(tickers, 2)), 45)
    edges = chain + [("commodity", a, b, rng.randrange(4)) for a, b in pairs]
    forest, trees = kruskal(sorted(edges, key=lambda edge: (edge[3], *edge[1:3])))

    edges_df = create_df(spark, edges, EDGES_SCHEMA)
    assert_rows_equal(
        graph.spanning_forest(edges_df, ["cost", "ticker_a", "ticker_b"], task_edges),
        forest,
    )

    nodes = list(itertools.product(["index", "commodity"], tickers))
    members = {node: trees.get(node, {node}) for node in nodes}
    components = graph.connected_components(
        create_df(spark, nodes, "type string, ticker string"), edges_df, task_edges
    )
    assert_rows_equal(
        components, [(*node, min(tree)[1], len(tree)) for node, tree in members.items()]
    )


@pytest.mark.parametrize("tickers, days", [(10, 60), (60, 30)])
def test_factor_loadings_match_svd_for_tall_and_wide_matrices(spark, tickers, days):
    returns_pdf = make_ragged_returns(tickers, days).assign(constant=0.01, empty=np.nan)
    loadings = market_factor_loadings(make_panel(spark, index=returns_pdf))
    assert_rows_equal(loadings, reference_leading_factor("index", returns_pdf))


def test_leading_eigenpair_resolves_small_eigengap_or_raises():
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(600, 600)))[0]
    matrix = rotation * [1, 0.9999, *np.linspace(0.99, 0, 598)] @ rotation.T
    eigenvalue, eigenvector = leading_eigenpair(matrix.dot, 600)
    assert eigenvalue == pytest.approx(1)
    assert np.abs(eigenvector) == pytest.approx(np.abs(rotation[:, 0]), abs=1e-7)
    with pytest.raises(ArithmeticError):
        leading_eigenpair(matrix.dot, 600, max_steps=3)


def assert_equal_risk_contributions(rows, returns_pdf):
    returns_pdf = returns_pdf.loc[
        :, (returns_pdf.count() >= 20) & (returns_pdf.nunique() > 1)
    ]
    actual = pd.DataFrame(map(dict, (row.asDict() for row in rows))).set_index("ticker")
    assert sorted(actual.index) == sorted(returns_pdf)
    actual = actual.loc[returns_pdf.columns]
    scaled = (
        ((returns_pdf - returns_pdf.mean()) / np.sqrt(returns_pdf.count() - 1))
        .fillna(0)
        .to_numpy()
    )
    covariances = scaled.T @ scaled * (0.9 + 0.1 * np.eye(len(actual)))
    contributions = actual.weight * (covariances @ actual.weight)
    assert actual.weight.min() > 0 and actual.weight.sum() == pytest.approx(1)
    assert list(actual.risk_share) == pytest.approx(
        list(contributions / contributions.sum()), rel=1e-9
    )
    assert list(actual.risk_share) == pytest.approx(
        [1 / len(actual)] * len(actual), rel=2e-4
    )
    assert list(actual.n_returns) == list(returns_pdf.count())
    assert list(actual.volatility) == pytest.approx(list(returns_pdf.std()))


def test_risk_parity_handles_hedged_series_and_single_series(spark):
    hedged = make_ragged_returns(150, 40) * np.resize([1, -1, 100], 150)
    returns_by_class = {
        "index": hedged.assign(constant=0.01),
        "commodity": make_ragged_returns(1, 40),
    }
    rows = risk_parity_weights(make_panel(spark, **returns_by_class)).collect()
    for asset_class, returns_pdf in returns_by_class.items():
        assert_equal_risk_contributions(
            [row for row in rows if row.type == asset_class], returns_pdf
        )


def test_risk_parity_query(spark, data_dir):
    rows = correlations.risk_parity_weights(spark, data_dir).collect()
    for asset_class, returns_pdf in load_plausible_returns(data_dir).items():
        assert_equal_risk_contributions(
            [row for row in rows if row.type == asset_class], returns_pdf
        )


@pytest.mark.parametrize(
    "tile", [TileSize(), TileSize(times=16)], ids=["short", "long history"]
)
def test_tile_emits_only_local_spanning_forest_edges(spark, tile):
    packed = pack_series(make_panel(spark, index=make_ragged_returns(30, 60)), tile)
    assert (
        compute_pair_correlations(packed, PairFilter(20, forest_places=9), tile).count()
        == 29
    )


def test_thin_edges_prunes_batches_incrementally():
    rng = np.random.default_rng(8)
    endpoints = rng.integers(0, 200, (2, 450_000))
    costs = rng.permutation(450_000)
    column_names = ["type", "source", "target", "cost"]
    edges = pa.table([np.zeros_like(costs), *endpoints, costs], names=column_names)
    pruned = thin_edges(edges.to_batches(10_000), ["cost"], graph.MAX_EDGES_PER_TASK)
    batches, peak_bytes = measure_peak_memory(lambda: list(pruned))
    forest, _ = kruskal(zip(*edges.sort_by("cost").to_pydict().values()))
    assert list(zip(*pa.Table.from_batches(batches).to_pydict().values())) == forest
    assert peak_bytes < edges.nbytes


def test_tile_computation_and_edge_pruning_run_in_separate_tasks(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(structure, "spanning_forest", lambda edges, order: edges)
    edges = structure.correlation_spanning_tree(
        make_panel(spark, index=make_ragged_returns(5, 60))
    )
    edges.explain()
    assert "InArrow" not in capsys.readouterr().out
    assert edges.count() == 4


def test_spanning_tree_query(spark, data_dir):
    edges = [
        (asset_class, a, b, *pearson(returns_pdf[a], returns_pdf[b]))
        for asset_class, returns_pdf in load_plausible_returns(data_dir).items()
        for a, b in itertools.combinations(sorted(returns_pdf), 2)
    ]
    edges = [
        (*edge[:3], edge[4]) for edge in edges if edge[3] >= 20 and edge[4] is not None
    ]
    forest, _ = kruskal(
        sorted(edges, key=lambda edge: (-round(edge[3], 9), *edge[1:3]))
    )
    assert_rows_equal(correlations.correlation_spanning_tree(spark, data_dir), forest)


def test_factor_query(spark, data_dir):
    returns_by_class = load_plausible_returns(data_dir)
    expected = [
        row
        for asset_class, pdf in returns_by_class.items()
        for row in reference_leading_factor(asset_class, pdf)
    ]
    assert_rows_equal(correlations.market_factor_loadings(spark, data_dir), expected)

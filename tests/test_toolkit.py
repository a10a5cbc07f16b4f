"""Tests for generic table operator options and the accuracy of approximate aggregations."""

import bisect
import operator
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from closebook.operators import enrich, reshape, spines
from closebook.queries import toolkit
from closebook.queries.toolkit_sql import EXACT_FEED_CARDINALITY
from closebook.sources.dataset import Dataset, catalog_tables_like
from tests.support import assert_rows_equal, create_df, run_sql, values


@pytest.fixture
def shirts(spark):
    rows = [("S", "red", 1), ("S", "red", 1), ("S", "50% blue's", 3), ("M", "red", 4)]
    return create_df(spark, rows, "size string, colour string, stock int")


def test_pivot_counts_by_default_and_supports_custom_aggregates(shirts):
    colours = ["red", "50% blue's"]
    counts_df = reshape.conditional_pivot(
        shirts, ["size"], "colour", colours, plain_names=True
    )
    assert counts_df.columns == ["size", "red", "_50_blues"]
    assert_rows_equal(counts_df, [("S", 2, 1), ("M", 1, 0)])

    options = {
        "compare": operator.ge,
        "then": F.col("size"),
        "otherwise": None,
        "suffix": "+",
    }
    sizes_df = reshape.conditional_pivot(
        shirts, [], "stock", [1, 4], aggregate=F.count_distinct, **options
    )
    assert sizes_df.first().asDict() == {"1+": 2, "4+": 1}


def test_unpivot_casts_to_string_and_preserves_nulls(spark):
    df = create_df(
        spark, [(1, True, None, 0)], "id int, ok boolean, `a.b` date, junk int"
    )
    unpivoted_df = reshape.unpivot_columns(
        df, keep=["id"], remove=["JUNK"], field_name="field"
    )
    assert unpivoted_df.columns == ["id", "field", "value"]
    assert_rows_equal(unpivoted_df, [(1, "ok", "true"), (1, "a.b", None)])


def test_union_casts_columns_to_first_seen_type(spark):
    tables = {
        "old": create_df(spark, [(1, "pi"), (0, "")], "id int, number string"),
        "new": create_df(spark, [(7, 2, "red")], "NUMBER int, id int, colour string"),
    }
    union_df = reshape.union_tables(tables, where="id > 0")
    assert union_df.columns == ["source_relation", "id", "number", "colour"]
    assert_rows_equal(union_df, [("old", 1, "pi", None), ("new", 2, "7", "red")])
    assert reshape.union_tables(tables, include=["ID"], source_column=None).columns == [
        "id"
    ]
    with pytest.raises(ValueError):
        reshape.union_tables(tables, include=["id"], exclude=["colour"])
    with pytest.raises(ValueError):
        reshape.union_tables({})


def test_deduplicate_sorts_nulls_last_and_preserves_null_keys(spark):
    df = create_df(
        spark, [(None, None), (None, 2), ("a", None)], "key string, version int"
    )
    assert_rows_equal(
        reshape.deduplicate(df, ["key"], ["version"]), [(None, 2), ("a", None)]
    )


def test_top_values_ranks_by_count_or_custom_aggregate(shirts):
    assert_rows_equal(reshape.top_values(shirts, "size"), [("S", 3, 1), ("M", 1, 2)])
    assert_rows_equal(
        reshape.top_values(shirts, "size", 1, rank_by=-F.max("stock")), [("M", 1, 1)]
    )


def test_surrogate_key_can_treat_null_as_empty_string(spark):
    df = create_df(spark, [(None,), ("",)], "text string")
    keyed_df = enrich.add_surrogate_key(df, ["text"], "key", nulls_as_empty=True)
    assert len(set(values(keyed_df, "key"))) == 1


@pytest.mark.parametrize(
    "unit, start, end, expected",
    [
        (
            "day",
            (2025, 3, 8),
            (2025, 3, 11),
            [(2025, 3, 8), (2025, 3, 9), (2025, 3, 10)],
        ),
        (
            "hour",
            (2025, 3, 9, 1),
            (2025, 3, 9, 3, 59),
            [(2025, 3, 9, 1), (2025, 3, 9, 2)],
        ),
        ("week", (2025, 1, 5), (2025, 1, 6), [(2025, 1, 5)]),
        ("month", (2025, 1, 31), (2025, 3, 1), [(2025, 1, 31), (2025, 2, 28)]),
        ("year", (2025, 1, 1), (2025, 12, 31), []),
    ],
)
def test_date_spine_has_one_row_per_period_boundary_crossed(
    spark, unit, start, end, expected
):
    spine_df = spines.date_spine(spark, unit, datetime(*start), datetime(*end))
    assert values(spine_df, f"date_{unit}") == [
        datetime(*date_parts) for date_parts in expected
    ]


def test_tables_like_filters_dataset_tables_by_pattern(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    assert list(dataset.tables_like("%QUOTE_")) == ["commodity_quotes", "index_quotes"]
    assert list(dataset.tables_like("price%", exclude="%LINES")) == ["price_history"]
    assert not dataset.tables_like("price.history")


def test_catalog_tables_like_filters_session_catalog_by_pattern(spark, tmp_path):
    spark.sql(f"CREATE DATABASE shards LOCATION '{tmp_path}/shards'")
    try:
        for name in ("events_1", "events_2", "events_old", "other"):
            spark.range(1).write.saveAsTable(f"shards.{name}")
        tables = catalog_tables_like(spark, "SHARD%", "events%", exclude="%old")
        assert_rows_equal(
            reshape.union_tables(tables),
            [("shards.events_1", 0), ("shards.events_2", 0)],
        )
    finally:
        spark.sql("DROP DATABASE shards CASCADE")


@pytest.fixture(params=["large", "awkward"])
def sketched_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.1"


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, sketched_dir
):
    query = """SELECT ticker, list(daily_return ORDER BY daily_return) FROM raw_prices
                   WHERE ticker IS NOT NULL AND isfinite(daily_return) GROUP BY ticker"""
    sorted_returns = dict(run_sql(sketched_dir, query)[1])
    rows = toolkit.approx_return_quantiles(spark, sketched_dir).collect()
    assert {row.ticker: row.n_returns for row in rows} == {
        ticker: len(sorted_returns[ticker]) for ticker in sorted_returns
    }
    for row in rows:
        for name, quantile in toolkit.RETURN_QUANTILES.items():
            min_rank = bisect.bisect_left(sorted_returns[row.ticker], row[name]) + 1
            max_rank = bisect.bisect_right(sorted_returns[row.ticker], row[name])
            tolerance = 0.002 * row.n_returns + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.n_returns
                <= max_rank + tolerance
            )


def test_approx_cardinalities_are_within_five_percent(spark, sketched_dir):
    exact_counts = {
        row[0]: row[1:] for row in run_sql(sketched_dir, EXACT_FEED_CARDINALITY)[1]
    }
    rows = toolkit.approx_feed_cardinality(spark, sketched_dir).collect()
    assert len(rows) == len(exact_counts)
    for arrival_date, n_messages, *estimates in rows:
        assert n_messages == exact_counts[arrival_date][0]
        assert estimates == pytest.approx(exact_counts[arrival_date][1:], rel=0.05)

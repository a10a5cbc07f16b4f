"""Test the options of the generic data quality checks against passing and failing rows."""

import pytest
from pyspark.sql import functions as F

from closebook.operators import quality, reconcile
from closebook.operators.check_suite import Check, quality_report
from tests.support import INF, NAN, assert_rows_equal, day, create_df, values


@pytest.fixture
def numbers(spark):
    return lambda *x_values: create_df(
        spark, [(value,) for value in x_values], "x double"
    )


def test_accepted_range_supports_optional_exclusive_and_column_bounds(numbers):
    df = numbers(0.0, 1.0, 2.0, INF, NAN, None).withColumn("cap", F.lit(1.5))
    assert values(quality.accepted_range(df, "x", 0, 2), "x") == [INF]
    assert values(quality.accepted_range(df, "x", 0, 2, inclusive=False), "x") == [
        0,
        2,
        INF,
    ]
    assert values(quality.accepted_range(df, "x", low=1), "x") == [0]
    assert values(quality.accepted_range(df, "x", high=F.col("cap")), "x") == [2, INF]
    assert values(quality.accepted_range(df, "x"), "x") == []


def test_ungrouped_checks_handle_empty_tables_and_missing_values(numbers):
    for df in (numbers(), numbers(None, NAN, NAN)):
        assert quality.find_all_null_groups(df, "x").count() == 1
        assert quality.find_constant_groups(df, "x").isEmpty()
        assert quality.unique(df, "x").isEmpty()
    assert quality.find_all_null_groups(numbers(None, 0.0), "x").isEmpty()
    assert_rows_equal(
        quality.find_constant_groups(numbers(1.0, None, 1.0), "x"), [(1.0, 2)]
    )


def test_not_null_proportion_bounds_are_inclusive(numbers):
    df = numbers(1.0, NAN)
    assert quality.not_null_proportion(df, "x", at_least=0.5, at_most=0.5).isEmpty()
    assert_rows_equal(
        quality.not_null_proportion(df, "x", at_least=0.1, at_most=0.4), [(2, 0.5)]
    )


def test_spaces_count_as_empty_only_when_trimmed(spark):
    df = create_df(spark, [("",), (" ",), ("\t",), (None,)], "`a.b` string")
    assert values(quality.find_empty_strings(df, "a.b"), "a.b") == ["", " "]
    assert values(quality.find_empty_strings(df, "a.b", trim_spaces=False), "a.b") == [
        ""
    ]


def test_freshness_check_can_ignore_time_of_day(spark):
    df = create_df(spark, [(day(0, hours=9),)], "at timestamp_ntz")
    as_of = day(1, hours=17)
    assert_rows_equal(
        quality.find_stale_groups(df, "at", as_of, 1),
        [(day(0, hours=9), day(0, hours=17))],
    )
    assert quality.find_stale_groups(
        df, "at", as_of, 1, ignore_time_of_day=True
    ).isEmpty()
    assert quality.find_stale_groups(df, "at", as_of, 32, unit="hour").isEmpty()
    assert quality.find_stale_groups(df.limit(0), "at", as_of, 1).isEmpty()


def test_sequence_check_supports_numbers_and_timestamps(spark):
    df = create_df(
        spark, [(n, day(n)) for n in (6, 0, 2, 8)], "n int, at timestamp_ntz"
    )
    assert values(quality.find_sequence_violations(df, "n", step=2), "n") == [6]
    assert values(
        quality.find_sequence_violations(df, "at", step=48, unit="hour"), "n"
    ) == [6]


@pytest.mark.parametrize(
    "options, failing",
    [
        ({}, [5]),
        ({"allow_zero_length": True}, []),
        ({"gaps": "not_allowed", "allow_zero_length": True}, [2]),
        ({"gaps": "required", "allow_zero_length": True}, [0]),
    ],
)
def test_range_check_gap_and_zero_length_options(spark, options, failing):
    df = create_df(spark, [(0, 2), (2, 4), (5, 5)], "low int, high int")
    assert (
        values(quality.find_range_violations(df, "low", "high", **options), "low")
        == failing
    )


def test_quality_report_counts_rows_or_distinct_values_against_thresholds(numbers):
    checks = [
        Check.not_null("x"),
        Check.accepted_range("x", 0, 9),
        Check.accepted_values("x", [1.0]),
        Check(
            "positive",
            "x",
            lambda value: F.count_if(value > 0),
            warn_above=1,
            error_above=4,
        ),
    ]
    report_df = quality_report({"model": (numbers(1.0, 9.0, 9.0, 9.0, NAN), checks)})
    assert_rows_equal(
        report_df.drop("model", "column_name"),
        [
            ("not_null", 1, True, True),
            ("accepted_range", 0, False, False),
            ("accepted_values", 1, True, True),
            ("positive", 4, True, False),
        ],
    )


def test_table_diff_options(spark):
    left_df = create_df(
        spark, [(None, 1.00001, "a")] * 2, "id int, x double, note string"
    )
    right_df = create_df(spark, [("b", 1.00002, None)], "note string, X double, id int")
    assert reconcile.table_diff(left_df, right_df, exclude=["NOTE"], places=4).isEmpty()
    assert_rows_equal(
        reconcile.table_diff(left_df, right_df, compare=["x"], places=8),
        [("a_minus_b", 1.00001), ("b_minus_a", 1.00002)],
    )
    with pytest.raises(ValueError, match="note"):
        reconcile.table_diff(left_df, right_df.drop("note"))
    with pytest.raises(ValueError, match="not both"):
        reconcile.table_diff(left_df, right_df, compare=["x"], exclude=["id"])


def test_ungrouped_row_count_checks(numbers):
    empty_df = numbers()
    two_row_df = numbers(1.0, 2.0)
    assert reconcile.equal_rowcount(two_row_df, two_row_df).isEmpty()
    assert_rows_equal(reconcile.equal_rowcount(empty_df, two_row_df), [(0, 2, 2)])
    assert reconcile.fewer_rows(empty_df, two_row_df).isEmpty()
    assert_rows_equal(reconcile.fewer_rows(two_row_df, two_row_df), [(2, 2, 1)])

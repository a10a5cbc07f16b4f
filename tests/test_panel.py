"""Verify that slicing long series changes their partitioning without affecting results."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebook.functions.columns import nulls_last
from closebook.operators.panel import Panel
from closebook.operators.slicing import SLICE_ROWS_SETTING
from tests.support import assert_rows_equal, get_final_plan, create_df

SCHEMA = "key string, at bigint, value bigint"


@pytest.fixture(params=["whole", "cut"])
def either_way(request, configure):
    if request.param == "cut":
        configure({SLICE_ROWS_SETTING: 3})


def make_skewed_rows():
    rng = random.Random(1)
    keys = ["hot"] * 400 + [None] * 130 + ["short"] * 5 + ["single"]
    rows = [(key, i, rng.choice([None, *range(-9, 10)])) for i, key in enumerate(keys)]
    rng.shuffle(rows)
    return rows


def make_panel(spark, rows, keys=("key",)):
    return Panel.of(create_df(spark, rows, SCHEMA), keys, ["at"])


def reference_window_apply(rows, window_fn):
    """Append ``window_fn(ordered_series_values, row_index)`` to each row, grouping by key."""
    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        rows_by_key[row[0]].append(row)
    return [
        (*row, window_fn([series_row[-1] for series_row in series], index))
        for series in rows_by_key.values()
        for index, row in enumerate(series)
    ]


def sum_non_null(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def add_rolling_sum(panel, output_col, input_col, preceding, following):
    def build_columns(window):
        return {
            output_col: F.sum(input_col).over(window.rowsBetween(-preceding, following))
        }

    return panel.rolling(build_columns, preceding=preceding, following=following)


def reference_rolling_sum(rows, preceding, following):
    return reference_window_apply(
        rows,
        lambda values, i: sum_non_null(
            values[max(0, i - preceding) : i + following + 1]
        ),
    )


@pytest.mark.parametrize(
    "frames", [[(19, 0)], [(70, 55)], [(30, 1), (10, 1), (1, 1), (30, 9)]]
)
def test_chained_window_frames(spark, either_way, frames):
    expected = make_skewed_rows()
    panel = make_panel(spark, expected)
    input_col = "value"
    for i, frame in enumerate(frames):
        panel = add_rolling_sum(panel, f"sum_{i}", input_col, *frame)
        input_col = f"sum_{i}"
        expected = reference_rolling_sum(expected, *frame)
    assert_rows_equal(panel.rows, expected)


def test_window_frame_spans_long_gap_of_filtered_rows(spark, either_way):
    rows = make_skewed_rows()
    sliced = make_panel(spark, rows).with_previous("unused", "value").drop("unused")
    filtered = sliced.where(~F.col("at").between(20, 380))
    expected = reference_rolling_sum(
        [row for row in rows if not 20 <= row[1] <= 380], 5, 5
    )
    assert_rows_equal(add_rolling_sum(filtered, "sum", "value", 5, 5).rows, expected)


def test_running_aggregates_and_totals(spark, either_way):
    rows, value = make_skewed_rows(), F.col("value")
    panel = make_panel(spark, rows).running_sum("sum", value).running_max("max", value)
    panel = panel.numbered("place").with_totals(total=F.sum(value), size=F.count("*"))

    def compute_expected(values, index):
        prefix = values[: index + 1]
        running_max = max(
            (value for value in prefix if value is not None), default=None
        )
        return (
            sum_non_null(prefix),
            running_max,
            index + 1,
            sum_non_null(values),
            len(values),
        )

    assert_rows_equal(
        panel.rows,
        [(*row[:3], *row[3]) for row in reference_window_apply(rows, compute_expected)],
    )


def test_panel_without_keys_is_a_single_series(spark, either_way):
    rows = [("any", i, i) for i in range(300)]
    sums_df = make_panel(spark, rows, keys=[]).running_sum("sum", F.col("value")).rows
    assert_rows_equal(sums_df.select("at", "sum"), enumerate(accumulate(range(300))))


@pytest.mark.parametrize("copies", [2, 200])
def test_first_of_ties_deduplicates_on_sort_key(spark, either_way, copies):
    rows = [("a", i, i) for i in range(300)]
    duplicates = [("a", 120, value) for value in range(121, 120 + copies)]
    panel = (
        make_panel(spark, duplicates + rows)
        .first_of_ties("value")
        .with_previous("before", "value")
    )
    assert_rows_equal(
        panel.rows, [("a", i, i, i - 1 if i else None) for i in range(300)]
    )


def test_nulls_can_be_ordered_last(spark, either_way):
    rows = [("a", value if value < 100 else None, value) for value in range(300)]
    panel = Panel.of(
        create_df(spark, rows, SCHEMA), ["key"], [*nulls_last("at"), "value"]
    )
    lead_df = panel.with_next("after", "value").rows.select("value", "after")
    assert_rows_equal(
        lead_df, [(value, value + 1 if value < 299 else None) for value in range(300)]
    )


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    length=st.integers(0, 200),
    preceding=st.integers(0, 60),
    following=st.integers(0, 60),
)
def test_rolling_sum_for_any_frame_and_series_length(
    spark, configure, length, preceding, following
):
    configure({SLICE_ROWS_SETTING: 1})
    rows = [("a", i, i * i) for i in range(length)]
    summed = add_rolling_sum(
        make_panel(spark, rows), "sum", "value", preceding, following
    )
    assert_rows_equal(summed.rows, reference_rolling_sum(rows, preceding, following))


def test_skewed_series_is_detected_and_split_across_partitions_in_one_shuffle(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": False})
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, -1).otherwise(row_id % 3000)
    panel = Panel.of(spark.range(1_200_000).withColumn("key", key), ["key"], ["id"])
    df = panel.with_previous("before", row_id).with_previous("earlier", "before").rows

    step = F.when(F.col("key") == -1, 3).otherwise(3000)
    is_correct = F.col("earlier").eqNullSafe(
        F.when(row_id >= 2 * step, row_id - 2 * step)
    )
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.bool_and(is_correct))
        .collect()
    )
    assert all(all_correct for _, _, all_correct in partition_stats)
    assert sum(row_count for _, row_count, _ in partition_stats) == 1_200_000
    assert max(row_count for _, row_count, _ in partition_stats) < 400_000 / 2

    plan = get_final_plan(df.where(~is_correct))
    assert (
        sum("Exchange" in line and "_slice" in line for line in plan.splitlines()) == 1
    )

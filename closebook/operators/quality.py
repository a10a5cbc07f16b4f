"""Generic data quality checks. Each returns its violations, so an empty result means a pass.

NaN is treated as null, and nulls fail only the checks that test for missing values.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.columns import column, columns, nan_as_null, nulls_last
from closebook.functions.temporal import timestamp_literal
from closebook.operators.joins import lookup_join
from closebook.operators.panel import Panel

# Required comparison between a range's end and the next range's start, for each gap policy.
GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def is_out_of_range(
    value: Column, low: object = None, high: object = None, inclusive: bool = True
) -> Column:
    """Check whether a value is out of bounds. A bound is a literal, column or None (unbounded)."""
    compare = operator.lt if inclusive else operator.le
    too_low = F.lit(False) if low is None else compare(value, F.lit(low))
    too_high = F.lit(False) if high is None else compare(F.lit(high), value)
    return too_low | too_high


def not_null(rows: DataFrame, *col_names: str) -> DataFrame:
    """Return each row once per listed column that is null, identified in ``column_name``."""
    null_col_names = [
        F.when(nan_as_null(rows, name).isNull(), name) for name in col_names
    ]
    incomplete = rows.where(F.coalesce(*null_col_names).isNotNull())
    return incomplete.withColumn(
        "column_name", F.explode(F.array_compact(F.array(*null_col_names)))
    )


def accepted_range(
    rows: DataFrame,
    col_name: str,
    low: object = None,
    high: object = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return rows whose value is outside the bounds."""
    value = column(col_name)
    is_present = nan_as_null(rows, col_name).isNotNull()
    return rows.where(is_out_of_range(value, low, high, inclusive) & is_present)


def accepted_values(
    rows: DataFrame, col_name: str, values: Sequence[object]
) -> DataFrame:
    """Return each value not in the allowlist as ``value_field``, with its ``n_records``."""
    violations = rows.where(~nan_as_null(rows, col_name).isin(*values))
    return violations.groupBy(column(col_name).alias("value_field")).agg(_n_records())


def find_forbidden_values(
    rows: DataFrame, col_name: str, values: Sequence[object]
) -> DataFrame:
    """Return the distinct denylisted values found in the column, as ``value_field``."""
    violations = rows.where(column(col_name).isin(*values))
    return violations.select(column(col_name).alias("value_field")).distinct()


def unique(rows: DataFrame, col_name: str) -> DataFrame:
    """Return each duplicated non-null value as ``unique_field``, with its ``n_records``."""
    values = rows.select(column(col_name).alias("unique_field")).dropna()
    return find_duplicate_keys(values, ["unique_field"])


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicated key with its ``n_records``. Nulls compare as equal."""
    return rows.groupBy(*columns(keys)).agg(_n_records()).where(F.col("n_records") > 1)


def find_rule_violations(rows: DataFrame, rule: str | Column) -> DataFrame:
    """Return the original rows for which ``rule`` is false. Rows where it is null pass."""
    rule = F.expr(rule) if isinstance(rule, str) else rule
    normalized_cols = [nan_as_null(rows, name).alias(name) for name in rows.columns]
    return (
        rows.select(*normalized_cols, F.struct("*").alias("_row"))
        .where(~rule)
        .select("_row.*")
    )


def find_empty_strings(
    rows: DataFrame, col_name: str, trim_spaces: bool = True
) -> DataFrame:
    """Return rows with an empty string, by default after trimming spaces (not other whitespace)."""
    return rows.where(
        (F.trim(column(col_name)) if trim_spaces else column(col_name)) == ""
    )


def find_all_null_groups(
    rows: DataFrame, col_name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return all-null groups with their ``n_records``. Without ``by``, an empty table fails."""
    non_null_count = F.count(nan_as_null(rows, col_name)).alias("_filled")
    groups = rows.groupBy(*columns(by)).agg(_n_records(), non_null_count)
    return groups.where(F.col("_filled") == 0).drop("_filled")


def find_constant_groups(
    rows: DataFrame, col_name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return groups that have exactly one distinct value, with that value and its ``n_records``."""
    value = nan_as_null(rows, col_name)
    groups = rows.groupBy(*columns(by)).agg(
        F.min(value).alias(col_name),
        F.max(value).alias("_highest"),
        F.count(value).alias("n_records"),
    )
    return groups.where(column(col_name) == F.col("_highest")).drop("_highest")


def not_null_proportion(
    rows: DataFrame,
    col_name: str,
    at_least: float,
    at_most: float = 1.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return groups whose proportion of non-null values is outside the inclusive bounds."""
    proportion = F.try_divide(F.count(nan_as_null(rows, col_name)), F.count("*"))
    groups = rows.groupBy(*columns(by)).agg(
        _n_records(), proportion.alias("not_null_proportion")
    )
    return groups.where(
        is_out_of_range(F.col("not_null_proportion"), at_least, at_most)
    )


def find_orphan_rows(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null foreign key has no matching parent.

    Filter either input beforehand to limit the scope of the check.
    """
    parent_keys = parent_df.select(column(parent_key).alias(foreign_key)).distinct()
    return lookup_join(
        child_df.where(column(foreign_key).isNotNull()),
        parent_keys,
        [foreign_key],
        "left_anti",
    )


def find_stale_groups(
    rows: DataFrame,
    col_name: str,
    as_of: datetime,
    max_age: int,
    unit: str = "day",
    by: Sequence[str] = (),
    ignore_time_of_day: bool = False,
) -> DataFrame:
    """Return groups whose ``most_recent`` value is more than ``max_age`` units before ``as_of``."""
    latest = F.max(column(col_name))
    threshold = F.timestamp_add(unit, F.lit(-max_age), timestamp_literal(as_of))
    if ignore_time_of_day:
        latest = latest.cast("date")
        threshold = threshold.cast("date")
    groups = rows.groupBy(*columns(by)).agg(latest.alias("most_recent"))
    return groups.withColumn("threshold", threshold).where("most_recent < threshold")


def find_sequence_violations(
    rows: DataFrame,
    col_name: str,
    step: int = 1,
    unit: str | None = None,
    by: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Return rows whose value is not ``previous_value`` plus ``step`` (in ``unit`` for timestamps).

    The first row of each group passes. ``tiebreak`` determines the order of duplicate values.
    """
    value = column(col_name)
    previous = F.col("previous_value")
    expected = (
        F.timestamp_add(unit, F.lit(step), previous)
        if unit
        else F.try_add(previous, F.lit(step))
    )
    panel = Panel.of(rows.where(value.isNotNull()), by, [col_name, *tiebreak])
    lag_df = panel.with_previous("previous_value", value).rows
    return lag_df.where(previous.isNotNull() & ~value.eqNullSafe(expected))


def find_range_violations(
    rows: DataFrame,
    start: str,
    end: str,
    by: Sequence[str] = (),
    gaps: str = "allowed",
    allow_zero_length: bool = False,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Return rows whose range is invalid or conflicts with the next range in their group.

    ``bad_range`` flags ranges that have a null bound, are inverted or (unless allowed) have zero
    length. ``overlaps_next`` flags ranges whose end and ``next_start`` violate the ``gaps`` policy.
    """
    if gaps not in GAP_RULES:
        raise ValueError(f"gaps must be one of {sorted(GAP_RULES)}, not {gaps!r}.")
    panel = Panel.of(rows, by, [*nulls_last(start), *nulls_last(end), *tiebreak])
    lead_df = panel.with_next("_next", F.struct(column(start).alias("start"))).rows
    is_valid = (operator.le if allow_zero_length else operator.lt)(
        column(start), column(end)
    )
    meets_gap_rule = GAP_RULES[gaps](column(end), F.col("_next.start"))
    check_cols = {
        "next_start": F.col("_next.start"),
        "bad_range": ~is_valid.eqNullSafe(True),
        "overlaps_next": F.col("_next").isNotNull() & ~meets_gap_rule.eqNullSafe(True),
    }
    return (
        lead_df.withColumns(check_cols)
        .drop("_next")
        .where("bad_range OR overlaps_next")
    )


def _n_records() -> Column:
    return F.count("*").alias("n_records")

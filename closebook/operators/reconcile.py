"""Reconcile two tables using a union and a single aggregation, so comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from closebook.functions.columns import column, columns
from closebook.operators.reshape import select_except


def table_diff(
    a: DataFrame,
    b: DataFrame,
    compare: Sequence[str] = (),
    exclude: Sequence[str] = (),
    places: int | None = None,
) -> DataFrame:
    """Return distinct rows found in only one table, labelled ``a_minus_b`` or ``b_minus_a``.

    All columns are compared unless ``compare`` or ``exclude`` is given. If ``places`` is set,
    fractional columns are rounded first, with ties rounded away from zero.
    """
    if compare and exclude:
        raise ValueError(
            "Give either the columns to compare or those to exclude, not both."
        )
    a, b = (_prepare_for_comparison(df, compare, exclude, places) for df in (a, b))
    unmatched_cols = {name.lower() for name in a.columns} ^ {
        name.lower() for name in b.columns
    }
    if unmatched_cols:
        raise ValueError(
            f"Only one of the tables has the columns {sorted(unmatched_cols)}."
        )
    diff_label = F.when(F.col("_in_b").isNull(), "a_minus_b").when(
        F.col("_in_a").isNull(), "b_minus_a"
    )
    counts = _join_group_counts(a, b, a.columns, "_in_a", "_in_b")
    return counts.where(diff_label.isNotNull()).select(
        diff_label.alias("which_diff"), *columns(a.columns)
    )


def frequency_diff(
    a: DataFrame, col_name: str, b: DataFrame, col_name_b: str | None = None
) -> DataFrame:
    """Compare value frequencies and return the (value, ``num_rows``) pairs unique to one table."""

    def count_values(df: DataFrame, source_col: str) -> DataFrame:
        return df.groupBy(column(source_col).alias(col_name)).agg(
            F.count("*").alias("num_rows")
        )

    return table_diff(
        count_values(a, col_name), count_values(b, col_name_b or col_name)
    )


def equal_rowcount(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return groups whose row counts differ, with the absolute difference in ``diff_count``.

    The sum of ``diff_count`` is the failure count. Groups found in only one table are included
    with a null ``diff_count`` and do not count as failures.
    """
    difference = F.abs(F.col("count_a") - F.col("count_b"))
    counts = _join_group_counts(a, b, by, "count_a", "count_b")
    return counts.where(~difference.eqNullSafe(0)).withColumn("diff_count", difference)


def fewer_rows(
    df: DataFrame, comparison_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return groups that do not have strictly fewer rows in ``df`` than in ``comparison_df``.

    ``row_count_delta`` is the number of excess rows, or 1 for equal counts, and its sum is the
    failure count. Groups found in only one table are included with a delta of 0.
    """
    excess = F.col("count_our_model") - F.col("count_comparison_model")
    delta = F.when(excess == 0, 1).otherwise(F.zeroifnull(excess))
    counts = _join_group_counts(
        df, comparison_df, by, "count_our_model", "count_comparison_model"
    )
    return counts.withColumn("row_count_delta", delta).where(
        F.col("row_count_delta") >= 0
    )


def _prepare_for_comparison(
    df: DataFrame, compare: Sequence[str], exclude: Sequence[str], places: int | None
) -> DataFrame:
    df = df.select(*columns(compare)) if compare else select_except(df, exclude)
    if places is None:
        return df
    fractional_cols = [
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    ]
    return df.withColumns(
        {name: F.round(column(name), places) for name in fractional_cols}
    )


def _join_group_counts(
    a: DataFrame, b: DataFrame, by: Sequence[str], alias_a: str, alias_b: str
) -> DataFrame:
    """Return each group's row count in both tables, or null where a table lacks the group."""
    keys = columns(by)
    combined = a.select(*keys, F.lit(True).alias("_is_a")).unionByName(
        b.select(*keys, F.lit(False).alias("_is_a"))
    )
    count_exprs = {
        alias_a: F.count_if(F.col("_is_a")),
        alias_b: F.count_if(~F.col("_is_a")),
    }
    return combined.groupBy(*keys).agg(
        *(
            (F.nullifzero(expr) if by else expr).alias(name)
            for name, expr in count_exprs.items()
        )
    )

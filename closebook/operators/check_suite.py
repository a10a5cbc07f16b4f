"""Run column-level data quality checks in a single table scan and report their failure counts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.columns import nan_as_null
from closebook.operators.joins import stack
from closebook.operators.quality import is_out_of_range


@dataclass(frozen=True)
class Check:
    """A data quality check. ``count_failures`` maps the column to an aggregate failure count."""

    name: str
    column: str
    count_failures: Callable[[Column], Column]
    warn_above: int = 0
    error_above: int = 0

    @classmethod
    def not_null(cls, column: str) -> Check:
        return cls("not_null", column, lambda value: F.count_if(value.isNull()))

    @classmethod
    def accepted_range(cls, column: str, low: float, high: float) -> Check:
        def count_out_of_range(value: Column) -> Column:
            return F.count_if(is_out_of_range(value, low, high))

        return cls("accepted_range", column, count_out_of_range)

    @classmethod
    def accepted_values(cls, column: str, values: Sequence[object]) -> Check:
        """Build a check that counts one failure per distinct unexpected value, not per row."""

        def count_unexpected(value: Column) -> Column:
            return F.count_distinct(F.when(~value.isin(*values), value))

        return cls("accepted_values", column, count_unexpected)


def quality_report(
    suites: Mapping[str, tuple[DataFrame, Sequence[Check]]],
) -> DataFrame:
    """Return one row per model and check. ``suites`` maps model names to (DataFrame, checks)."""
    return stack(
        _run_checks(model, df, checks) for model, (df, checks) in suites.items()
    )


def _run_checks(model: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    def build_result(check: Check) -> Column:
        failures = check.count_failures(nan_as_null(df, check.column))
        return F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.column).alias("column_name"),
            failures.alias("failures"),
            (failures > check.warn_above).alias("should_warn"),
            (failures > check.error_above).alias("should_error"),
        )

    results = df.agg(F.array(*map(build_result, checks)).alias("outcomes"))
    return results.select(F.lit(model).alias("model"), F.inline("outcomes"))

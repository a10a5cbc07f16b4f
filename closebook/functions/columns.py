"""Helpers for escaping column names and handling nulls and NaNs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

ColumnOrName = Column | str


def column(col: ColumnOrName) -> Column:
    """Reference a column, quoting names such as ``STX40.JO``. A Column is returned unchanged."""
    if isinstance(col, Column):
        return col
    return F.col("`" + col.replace("`", "``") + "`")


def columns(cols: Iterable[ColumnOrName]) -> list[Column]:
    return [column(col) for col in cols]


def nan_as_null(df: DataFrame, col_name: str) -> Column:
    """Replace NaN with null in a column. Spark would otherwise sort NaN above every number."""
    col = column(col_name)
    if isinstance(df.schema[col_name].dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(col), col)
    return col


def nulls_last(col: ColumnOrName) -> tuple[Column, Column]:
    """Return two sort keys that order ``col`` ascending with nulls last."""
    return column(col).isNull(), column(col)


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so it is evaluated once per row, however often it is referenced.

    Predicate pushdown inlines a column's expression into each filter. Spark does not inline
    through a generator, so this avoids repeating expensive parsing.
    """
    return F.explode(F.array(expr))

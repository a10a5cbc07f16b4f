"""Add derived columns to any table: keys, null-safe measures, distances and URL parts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.columns import ColumnOrName, columns
from closebook.functions.numeric import great_circle_distance, safe_add, safe_subtract
from closebook.functions.text import (
    NULL_KEY_TEXT,
    surrogate_key,
    url_host,
    url_parameter,
    url_path,
)

Operands = Mapping[str, Sequence[ColumnOrName]]


def add_surrogate_key(
    df: DataFrame,
    key_cols: Sequence[ColumnOrName],
    output_col: str = "surrogate_key",
    nulls_as_empty: bool = False,
) -> DataFrame:
    """Add a surrogate key computed as a deterministic hash of ``key_cols``."""
    return df.withColumn(
        output_col, surrogate_key(key_cols, "" if nulls_as_empty else NULL_KEY_TEXT)
    )


def add_safe_measures(
    df: DataFrame,
    totals: Operands | None = None,
    differences: Operands | None = None,
    ratios: Operands | None = None,
) -> DataFrame:
    """Add totals and differences that treat null as 0, and ratios that are null on division by 0."""
    operations = (
        (totals, safe_add),
        (differences, safe_subtract),
        (ratios, F.try_divide),
    )
    return df.withColumns(
        {
            name: compute(*columns(operands))
            for measures, compute in operations
            for name, operands in (measures or {}).items()
        }
    )


def add_distance(
    df: DataFrame,
    origin: tuple[ColumnOrName, ColumnOrName],
    destination: tuple[ColumnOrName, ColumnOrName],
    units: Sequence[str] = ("mi",),
) -> DataFrame:
    """Add the great-circle ``distance_<unit>`` between two (latitude, longitude) points."""
    return df.withColumns(
        {
            f"distance_{unit}": great_circle_distance(*origin, *destination, unit)
            for unit in units
        }
    )


def enrich_urls(
    df: DataFrame, url: ColumnOrName, parameters: Sequence[str] = ()
) -> DataFrame:
    """Add a URL's ``host`` and ``path``, and ``<name>_param`` for each given query parameter."""
    param_cols = {f"{name}_param": url_parameter(url, name) for name in parameters}
    return df.withColumns({"host": url_host(url), "path": url_path(url), **param_cols})

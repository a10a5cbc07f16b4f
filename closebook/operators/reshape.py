"""Select, union, pivot and deduplicate any table. Column name lists are case-insensitive."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from closebook.functions.columns import ColumnOrName, column, columns
from closebook.operators.joins import stack
from closebook.operators.panel import Panel
from closebook.runtime import prepare_for_reuse


def columns_except(rows: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Return the column names not in ``exclude``, in schema order. Unknown names are ignored."""
    excluded = {name.lower() for name in exclude}
    return [name for name in rows.columns if name.lower() not in excluded]


def select_except(
    rows: DataFrame, exclude: Sequence[str], prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns not in ``exclude``, optionally adding a prefix or suffix to each name."""
    selected_cols = columns_except(rows, exclude)
    return rows.select(
        *(column(name).alias(f"{prefix}{name}{suffix}") for name in selected_cols)
    )


def empty_strings_to_null(
    rows: DataFrame, col_names: Sequence[str] | None = None
) -> DataFrame:
    """Replace empty strings with null in ``col_names`` or all string columns, without trimming."""
    if col_names is None:
        col_names = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, StringType)
        ]
    return rows.withColumns(
        {name: F.nullif(column(name), F.lit("")) for name in col_names}
    )


def deduplicate(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key by ``order``. Columns given by name sort ascending, nulls last.

    Spark drops duplicates map-side, so a hot key does not overload a single task.
    """
    order = [
        column(key).asc_nulls_last() if isinstance(key, str) else key for key in order
    ]
    row_number = F.row_number().over(Window.partitionBy(*columns(keys)).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def top_values(
    rows: DataFrame,
    col_name: str,
    limit: int | None = None,
    rank_by: Column | None = None,
) -> DataFrame:
    """Rank a column's distinct non-null values, returning ``value``, ``n_records``, ``position``.

    Ranks by descending frequency, or by the ``rank_by`` aggregate ascending. Ties break by value.
    """
    counts = (
        rows.where(column(col_name).isNotNull())
        .groupBy(column(col_name).alias("value"))
        .agg(
            F.count("*").alias("n_records"),
            (-F.count("*") if rank_by is None else rank_by).alias("_rank"),
        )
    )
    order = ["_rank", "value"]
    if limit is None:
        return (
            Panel.of(prepare_for_reuse(counts), [], order)
            .numbered("position")
            .rows.drop("_rank")
        )
    position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return (
        counts.orderBy(*order)
        .limit(limit)
        .withColumn("position", position)
        .drop("_rank")
    )


def conditional_pivot(
    rows: DataFrame,
    by: Sequence[str],
    pivot_col: ColumnOrName,
    values: Sequence[object],
    *,
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, object], Column] = operator.eq,
    then: object = 1,
    otherwise: object = 0,
    prefix: str = "",
    suffix: str = "",
    plain_names: bool = False,
) -> DataFrame:
    """Pivot into one column per value using conditional aggregation.

    Each column aggregates ``then`` where ``pivot_col`` matches and ``otherwise`` elsewhere. By
    default this counts matches, returning 0 if there are none. ``plain_names`` sanitizes the new
    column names to lowercase letters, digits and underscores.
    """

    def build_aggregate(value: object) -> Column:
        name = f"{prefix}{value}{suffix}"
        case_expr = F.when(compare(column(pivot_col), value), then).otherwise(otherwise)
        return aggregate(case_expr).alias(
            sanitize_column_name(name) if plain_names else name
        )

    return rows.groupBy(*columns(by)).agg(*map(build_aggregate, values))


def sanitize_column_name(text: str) -> str:
    """Return a column name that needs no quoting, e.g. ``_10_year_bond`` for ``10-Year Bond!``."""
    words = re.split("[ -]+", text.lower())
    name = "_".join(re.sub(r"\W", "", word, flags=re.ASCII) for word in words)
    return f"_{name}" if name[:1].isdigit() else name


def unpivot_columns(
    rows: DataFrame,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot to long format with ``keep`` as ID columns, dropping ``remove``. Nulls are kept."""
    value_cols = columns_except(rows, [*keep, *remove])
    cast_df = rows.withColumns(
        {name: column(name).cast(cast_to) for name in value_cols}
    )
    return cast_df.unpivot(columns(keep), columns(value_cols), field_name, value_name)


def union_tables(
    tables: Mapping[str, DataFrame],
    *,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    types: Mapping[str, str] | None = None,
    source_column: str | None = "source_relation",
    where: str | Column | None = None,
) -> DataFrame:
    """Union tables by column name, recording each row's source table in ``source_column``.

    Missing columns are filled with null. Each column is cast to its type in ``types``, or else to
    its type in the first table that contains it. ``where`` filters each table before the union.
    """
    if include and exclude:
        raise ValueError(
            "Give either the columns to include or those to exclude, not both."
        )
    if not tables:
        raise ValueError("There are no tables to stack.")
    type_overrides = {
        name.lower(): data_type for name, data_type in (types or {}).items()
    }
    merged_schema: dict[str, tuple[str, DataType | str]] = {}

    def align_schema(source: str, rows: DataFrame) -> DataFrame:
        selected_cols = [F.lit(source).alias(source_column)] if source_column else []
        for name in columns_except(
            rows, columns_except(rows, include) if include else exclude
        ):
            field_spec = (
                name,
                type_overrides.get(name.lower(), rows.schema[name].dataType),
            )
            target_name, data_type = merged_schema.setdefault(name.lower(), field_spec)
            selected_cols.append(column(name).cast(data_type).alias(target_name))
        return (rows if where is None else rows.where(where)).select(*selected_cols)

    return stack(align_schema(source, rows) for source, rows in tables.items())

"""Assertion helpers and test data builders shared by the tests."""

import importlib.util
import inspect
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.schemas import TABLES

NAN = math.nan
INF = math.inf

QUERY_MODULES = (
    "checks",
    "correlations",
    "history",
    "ingestion",
    "learned",
    "markets",
    "models",
    "reporting",
    "streams",
    "toolkit",
)

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


class Stopped(Exception):
    """Raised by tests to simulate a job crash."""


def get_all_queries():
    """Return all public query functions in the library, keyed by name."""
    modules = [
        importlib.import_module(f"closebook.queries.{name}") for name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query):
    """Return the query's reference SQL from its sibling `_sql` module, or None if absent."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def run_sql(data_dir, statement):
    """Run SQL on a dataset in DuckDB and return (column name, Spark type) pairs and result rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{parquet_glob}')"
            )
        result = connection.sql(statement)
        spark_types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in result.types]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(rows, data_dir, statement):
    dtypes, expected = run_sql(data_dir, statement)
    assert rows.dtypes == dtypes
    assert_rows_equal(rows, expected)
    return expected


def assert_rows_equal(actual, expected, tolerance=1e-7):
    """Assert rows match in any order, with a float tolerance. Null equals null and NaN equals NaN."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def values(rows, name):
    return [row[name] for row in rows.collect()]


def day(offset, **time_of_day):
    """Return the datetime `offset` days after Monday 6 January 2025, at midnight by default."""
    return datetime(2025, 1, 6) + timedelta(days=offset, **time_of_day)


def to_arrow(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema):
    """Create a JVM-backed DataFrame via Arrow. A list would need Python workers on every scan."""
    return spark.createDataFrame(to_arrow(rows, schema), StructType.fromDDL(schema))


def table(spark, name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return create_df(spark, rows, TABLES[name])


def history(spark, closes_by_ticker, asset_class="index"):
    """Create a price history DataFrame from each ticker's closing prices on consecutive days."""
    price_rows = [
        (asset_class, day(offset), ticker, None if close is None else float(close))
        for ticker, closes in closes_by_ticker.items()
        for offset, close in enumerate(closes)
    ]
    return table(
        spark,
        "price_history",
        [(row_id, *row) for row_id, row in enumerate(price_rows)],
    )


def get_final_plan(rows):
    """Execute the DataFrame and return its final adaptive (AQE) physical plan as text."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_tuples(rows):
    return [
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    ]


def _sort_key(row):
    exact_keys = [
        repr(value) for value in row if not isinstance(value, (float, list, type(None)))
    ]
    float_keys = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
    return exact_keys, [value is None for value in row], float_keys


def _values_equal(actual, expected, tolerance):
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _values_equal(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        is_close = math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-4
        )
        return is_close or (math.isnan(actual) and math.isnan(expected))
    return actual == expected

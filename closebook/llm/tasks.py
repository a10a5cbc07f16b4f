"""Utilities for running Python functions inside Spark tasks."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Yield results in slices of this many rows, so a worker never buffers a whole batch of results.
SLICE_ROWS = 256

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def pickle_module_by_value(module_name: str) -> None:
    """Serialise a module with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


pickle_module_by_value(__name__)


def map_values(
    values: Column,
    func_factory: Callable[[], Callable[[pa.Scalar], Any]],
    return_type: str,
) -> Column:
    """Apply a function to each value of a column. Each task creates it with ``func_factory``."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for offset in range(0, len(batch), SLICE_ROWS):
                results = [func(value) for value in batch.slice(offset, SLICE_ROWS)]
                yield pa.array(results, arrow_type)

    return F.arrow_udf(apply, spark_type)(values)


def map_texts(
    texts: Column, func_factory: Callable[[], Callable[[str], Any]], return_type: str
) -> Column:
    """Like :func:`map_values`, for non-null strings that may contain invalid UTF-8."""

    def make_text_func() -> Callable[[pa.Scalar], Any]:
        func = func_factory()
        return lambda value: func(decode_utf8(value.as_py()))

    return map_values(texts.cast("binary"), make_text_func, return_type)


def cache_per_worker(
    spark: SparkSession, factory: Callable, data: Any
) -> Callable[[], Any]:
    """Broadcast ``data`` and return a getter that caches ``factory(data)`` on each worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Any:
        if "made" not in broadcast.value:
            broadcast.value["made"] = factory(broadcast.value["data"])
        return broadcast.value["made"]

    return get_or_create


def decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))

"""A strict JSON parser for the few messages that Spark's built-in parser misparses or rejects."""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_object(json_col: Column, field_types: Mapping[str, str]) -> Column:
    """Parse top-level ``string`` and ``double`` fields into a struct, with null on type mismatch.

    The struct is null unless the input is exactly one JSON object; unquoted NaN values are allowed.
    Null inputs are skipped without any Python processing.
    """
    struct_type = pa.struct(
        {name: pa.type_for_alias(dtype) for name, dtype in field_types.items()}
    )

    def parse(payloads: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(payloads)
        records = [
            _parse_typed_fields(payload, field_types)
            for payload in encoded.dictionary.to_pylist()
        ]
        return pa.array(records, struct_type).take(encoded.indices)

    schema = ", ".join(f"{name} {dtype}" for name, dtype in field_types.items())
    return F.arrow_udf(parse, schema)(json_col.cast("binary"))


def _parse_typed_fields(payload: bytes, field_types: Mapping[str, str]) -> dict | None:
    try:
        parsed = json.loads(
            payload.decode(errors="replace"),
            parse_int=float,
            parse_constant=_parse_nan_constant,
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(parsed, dict):
        return None
    return {
        name: _typed_value_or_none(parsed.get(name), dtype)
        for name, dtype in field_types.items()
    }


def _typed_value_or_none(value: object, dtype: str) -> bytes | float | None:
    if dtype == "string" and isinstance(value, str):
        return value.encode(errors="replace")
    return value if dtype == "double" and isinstance(value, float) else None


def _parse_nan_constant(constant: str) -> float:
    if constant != "NaN":
        raise ValueError(f"{constant} is not JSON.")
    return math.nan

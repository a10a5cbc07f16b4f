"""Per-document column expressions, all subquadratic in document length."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

LengthFunction = Callable[[Column], Column]


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression wherever it is used, which means once per element inside an
    array function. Binding it to a lambda variable avoids the recomputation.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    Each pass doubles the stride (Hillis and Steele, 1986). Appending to an accumulator array
    instead would copy it once per element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def scan(initial: Column) -> Column:
        last_level = F.log2(F.greatest(F.size(initial), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_level), initial, scan_step)

    return bind(values, scan)


def match_end_offsets(
    text: Column, pattern: Column, matches: Column, length_fn: LengthFunction
) -> Column:
    """Return the end offset of each of the pattern's ``matches``, in the units of ``length_fn``.

    The pattern must not match an empty string.
    """
    gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
    segment_lengths = F.zip_with(
        gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
    )
    return prefix_scan(segment_lengths, lambda acc, x: acc + x)


def concat_distinct(values: Column) -> Column:
    """Return an array's distinct non-null values as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")

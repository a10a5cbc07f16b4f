"""String expressions for CSV parsing, number formatting, surrogate keys and URL parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions.columns import ColumnOrName, column
from closebook.functions.numeric import finite

# Null placeholder for surrogate keys. Existing warehouse keys were hashed with this value.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"

# Schemes that are removed from a URL before it is split.
APP_SCHEMES = ("android-app://",)
WEB_SCHEMES = ("http://", "https://")

_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'
_NUMBER = r"\A\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into any number of fields, preserving enclosing quotes."""
    line = column(line)
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD))
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite number in decimal or scientific notation; return null for other input."""
    text = column(text)
    return F.when(text.rlike(_NUMBER), finite(text.try_cast("double")))


def format_fixed(value: ColumnOrName, places: int = 2) -> Column:
    """Format as fixed-point with half-even rounding. Negatives keep their sign, even ``-0.00``."""
    value = column(value)
    digits = F.format_string(f"%.{places}f", F.bround(F.abs(value), places))
    return F.when(value < 0, F.concat(F.lit("-"), digits)).when(
        value.isNotNull(), digits
    )


def format_percent(value: ColumnOrName, places: int = 2) -> Column:
    """Format a fraction as a percentage, such as ``-1.25%``."""
    return F.concat(format_fixed(column(value) * 100, places), F.lit("%"))


def surrogate_key(
    fields: Sequence[ColumnOrName], null_placeholder: str = NULL_KEY_TEXT
) -> Column:
    """Return the MD5 hash of the fields joined by ``-``. Use string, integer or date fields."""
    parts = [
        F.coalesce(column(field).cast("string"), F.lit(null_placeholder))
        for field in fields
    ]
    return F.md5(F.concat_ws("-", *parts))


def url_host(url: ColumnOrName) -> Column:
    """Extract the host and any port. The scheme is optional, so ``parse_url`` cannot be used."""
    return F.regexp_extract(
        _remove_substrings(column(url), APP_SCHEMES + WEB_SCHEMES), r"\A[^/?]*", 0
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path without its leading slash or query string. A bare host is returned as is."""
    stripped = _remove_substrings(column(url), WEB_SCHEMES)
    return F.when(
        stripped.rlike("[/?]"), F.regexp_extract(stripped, "/([^?]*)", 1)
    ).otherwise(stripped)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract a query parameter without URL-decoding it, or return null if it is empty.

    Matches the first ``name=``, even if it is the suffix of a longer parameter name.
    """
    after_name = F.split_part(column(url), F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.substring_index(after_name, "&", 1), F.lit(""))


def _remove_substrings(text: Column, substrings: Sequence[str]) -> Column:
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text

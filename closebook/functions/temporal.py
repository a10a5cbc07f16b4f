"""Helpers for ``timestamp_ntz`` columns, independent of the session and system time zones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions.columns import ColumnOrName, column

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r" \d\d:\d\d:\d\d"
_TIMESTAMP_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def timestamp_literal(moment: date) -> Column:
    """Convert a date or datetime to ``timestamp_ntz``; plain ``lit`` uses the system time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def parse_tick_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight); return null for other formats."""
    return _parse_if_matches(column(text), f"{_DATE}(?:{_TIME})?")


def parse_quote_time(text: ColumnOrName) -> Column:
    """Parse a feed's local ``yyyy-MM-dd HH:mm:ss`` timestamp, ignoring any trailing UTC offset."""
    return _parse_if_matches(
        F.substring(column(text), 1, _TIMESTAMP_SECONDS_LENGTH), _DATE + _TIME
    )


def _parse_if_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp_ntz"))


def format_timestamp(moment: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. Unlike ``date_format``, preserve times in DST gaps."""
    return F.substring_index(column(moment).cast("string"), ".", 1)


def truncate_to_month(moment: ColumnOrName) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.trunc(column(moment).cast("date"), "month")


def floor_to_seconds(moment: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since midnight."""
    midnight = column(moment).cast("date").cast("timestamp_ntz")
    elapsed = (column(moment) - midnight).cast("bigint")
    return F.timestamp_add("second", elapsed - elapsed % seconds, midnight)

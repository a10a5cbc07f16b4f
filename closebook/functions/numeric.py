"""Numeric expressions that handle missing values and division by zero without raising."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions.columns import ColumnOrName, column

# Spherical Earth radius, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = column(value)
    return F.when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def relative_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``(value - base) / base``, or null if ``base`` is 0."""
    return F.try_divide(column(value) - column(base), column(base))


def trend_label(daily_return: ColumnOrName) -> Column:
    """Label a return ``up``, ``down`` or ``flat`` by its sign. Null and NaN map to ``flat``."""
    sign = F.signum(column(daily_return))
    return F.when(sign == 1, "up").when(sign == -1, "down").otherwise("flat")


def safe_add(*values: ColumnOrName) -> Column:
    """Sum the values, treating null as 0."""
    return reduce(operator.add, (F.zeroifnull(column(value)) for value in values))


def safe_subtract(*values: ColumnOrName) -> Column:
    """Subtract the remaining values from the first, treating null as 0."""
    return reduce(operator.sub, (F.zeroifnull(column(value)) for value in values))


def bucket_number(
    value: ColumnOrName, low: float, high: float, num_buckets: int
) -> Column:
    """Return the 1-based index of the value's equal-width bucket in ``[low, high)``.

    Values below the range map to 0, and values at or above ``high`` to ``num_buckets + 1``.
    """
    if num_buckets < 1 or not low < high:
        raise ValueError("A histogram needs low < high and at least one bucket.")
    value = column(value)
    bucket = F.width_bucket(value, F.lit(low), F.lit(high), F.lit(num_buckets))
    # Rounding in width_bucket can assign a value just below a boundary to the next bucket.
    lower_bound = low + (bucket - 1) * (high - low) / num_buckets
    is_rounded_up = (bucket > 1) & (value < F.least(lower_bound, F.lit(high)))
    return (bucket - is_rounded_up.cast("int")).cast("int")


def great_circle_distance(
    lat_a: ColumnOrName,
    lon_a: ColumnOrName,
    lat_b: ColumnOrName,
    lon_b: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the haversine distance for coordinates in degrees, or null unless all are finite."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be one of {sorted(UNITS_PER_MILE)}, not {unit!r}.")
    lat_a, lon_a, lat_b, lon_b = map(finite, (lat_a, lon_a, lat_b, lon_b))

    def haversine(degrees: Column) -> Column:
        return F.sin(F.radians(degrees) / 2) ** 2

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_central_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(
        lon_b - lon_a
    )
    miles = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(clamp(hav_central_angle, 0.0, 1.0)))
    return miles * UNITS_PER_MILE[unit]

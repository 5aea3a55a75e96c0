"""Null-safe arithmetic, safe division and great-circle distance."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    call_function,
    coalesce,
    cos,
    greatest,
    isnan,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    try_divide,
    when,
)

from tablewright.expressions import Expression, as_column

# The Earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def _reduce_with_nulls_as_zero(
    binary_op: Callable[[Column, Column], Column], values: tuple[Expression, ...]
) -> Column:
    columns = [as_column(value) for value in values]
    result = reduce(binary_op, (coalesce(column, lit(0)) for column in columns))
    return when(coalesce(*columns).isNotNull(), result)


def safe_add(*values: Expression) -> Column:
    """Sum the values, treating nulls as 0. Returns null only if all values are null."""
    return _reduce_with_nulls_as_zero(operator.add, values)


def safe_sub(*values: Expression) -> Column:
    """Subtract the remaining values from the first, treating nulls as 0.

    Returns null only if all values are null.
    """
    return _reduce_with_nulls_as_zero(operator.sub, values)


def safe_div(numerator: Expression, denominator: Expression) -> Column:
    """Return the quotient, or null if the denominator is 0."""
    return try_divide(as_column(numerator), as_column(denominator))


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or intervals without floating-point error, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive integer without floating-point error, rounding toward negative infinity."""
    return trunc_div(dividend - pmod(dividend, lit(divisor)), divisor)


def haversine(
    lat1: Expression,
    lon1: Expression,
    lat2: Expression,
    lon2: Expression,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance between two points given in degrees.

    Returns null unless all four coordinates are finite.
    """
    if unit not in UNITS_PER_MILE:
        raise ValueError(
            f"The unit must be one of {sorted(UNITS_PER_MILE)}, not {unit!r}"
        )
    lat1, lon1, lat2, lon2 = (
        as_column(c).cast("double") for c in (lat1, lon1, lat2, lon2)
    )
    hav_lat = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    hav_lon = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    hav_angle = hav_lat + cos(radians(lat1)) * cos(radians(lat2)) * hav_lon
    # Floating-point error can push the value just outside the domain of the square root or arcsine.
    clamped = least(greatest(hav_angle, lit(0.0)), lit(1.0))
    miles = asin(sqrt(clamped)) * (2 * EARTH_RADIUS_MILES)
    return when(hav_angle.isNotNull() & ~isnan(hav_angle), miles * UNITS_PER_MILE[unit])

"""Missing-value handling, min-max scaling and vector arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, null for null. Spark sorts NaN above infinity, so one test covers both."""
    return F.abs(value) < math.inf


def finite(value: Column | str, otherwise: float | Column | None = None) -> Column:
    """Return the value if it is finite, else `otherwise`."""
    column = F.col(value) if isinstance(value, str) else value
    finite_value = F.when(is_finite(column), column)
    return finite_value if otherwise is None else finite_value.otherwise(otherwise)


def is_finite_vector(values: Column | str, length: Column | int) -> Column:
    """Check that an array has exactly `length` elements, all finite. Never returns null."""
    # Faster than a per-element lambda: array_max catches NaN and infinity, and array_contains propagates nulls.
    all_finite = (F.array_max(values) < math.inf) & ~F.array_contains(values, -math.inf)
    return F.coalesce((F.size(values) == length) & all_finite, F.lit(False))


def is_finite_matrix(
    rows: Column | str, width: Column | int, height: int | None = None
) -> Column:
    """Check that a nested array has `height` rows (default: at least one) of finite numbers. Never returns null."""
    has_valid_height = F.size(rows) > 0 if height is None else F.size(rows) == height
    return F.coalesce(
        has_valid_height & F.forall(rows, lambda row: is_finite_vector(row, width)),
        F.lit(False),
    )


def value_range(low: Column, high: Column) -> Column:
    """Return the min-max scaling denominator. A constant channel uses 1, so that it scales to 0."""
    return F.when(high == low, 1.0).otherwise(high - low)


def scale(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale a value in physical units, mapping `low` to 0 and `high` to 1."""
    return (value - low) / value_range(low, high)


def unscale(value: Column, low: Column, high: Column) -> Column:
    """Convert a min-max scaled value back to physical units."""
    return value * value_range(low, high) + low


def clip_unit(value: Column) -> Column:
    """Clamp a value to [0, 1]. The value must not be missing."""
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))


def total(values: Column | str) -> Column:
    """Return the sum of an array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def position_checksum(values: Column | str) -> Column:
    """Return the sum of an array's values, each weighted by its one-based position."""
    return total(F.transform(values, lambda value, index: value * (index + 1)))


def mean(values: Column | str) -> Column:
    """Return the mean of an array, or null if it is empty."""
    return F.try_divide(total(values), F.size(values))


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of the same length."""
    return total(F.zip_with(left, right, lambda a, b: a * b))


def percent_of(part: Column, base: Column) -> Column:
    """Return `part` as a percentage of the absolute value of `base`, or null if `base` is zero."""
    return F.try_divide(100 * part, F.abs(base))


def zero_if_negligible(value: Column) -> Column:
    """Replace near-zero values with zero to remove floating-point error from sums of doubles."""
    return F.when(F.abs(value) < 1e-9, 0.0).otherwise(value)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)

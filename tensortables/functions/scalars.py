"""Element-wise math with IEEE 754 semantics.

Spark SQL differs from array libraries in a few ways: NaN equals itself and is greater than every
number, division by zero raises or returns null, and ``%`` takes the sign of the dividend. These
expressions return the IEEE result whether or not ANSI mode is enabled. Use them on a scalar
column, or inside ``transform`` and ``zip_with`` on array columns.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}

# IEEE 754 half precision: stored fraction bits, the smallest normal number, and the smallest
# magnitude that rounds to infinity.
_HALF_FRACTION_BITS = 10
_HALF_MIN_NORMAL = 2.0**-14
_HALF_OVERFLOW = 65520.0


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Supports Parquet predicate pushdown."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def greater(left: Column, right: Column | float) -> Column:
    """Return ``left > right``, or false if either operand is NaN."""
    return (left > right) & ~F.isnan(left)


def less(left: Column, right: Column | float) -> Column:
    """Return ``left < right``, or false if either operand is NaN."""
    return greater(F.lit(right), left)


def equal(left: Column, right: Column | float) -> Column:
    """Return ``left == right``, or false if either operand is NaN."""
    return (left == right) & ~F.isnan(left)


def divide(dividend: Column, divisor: Column) -> Column:
    """Perform true division. Division by zero returns a signed infinity, or NaN for 0 / 0."""
    return F.coalesce(F.try_divide(dividend, divisor), dividend * F.pow(divisor, -1.0))


def power(base: Column, exponent: int | float) -> Column:
    """Raise ``base`` to a constant power.

    Small positive integer exponents use repeated multiplication, which keeps integers exact.
    """
    if isinstance(exponent, int) and 1 <= exponent < _INTEGER_BITS["bigint"]:
        return math.prod([base] * (exponent - 1), start=base)
    return F.pow(base, exponent)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Floor-divide integers by a positive integer; exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("int")


def remainder(dividend: Column, divisor: Column | float) -> Column:
    """Return the remainder of floor division, which has the sign of the divisor."""
    truncated = dividend % divisor
    signs_differ = F.signum(truncated) * F.signum(F.lit(divisor)) < 0
    return F.when(signs_differ, truncated + divisor).otherwise(truncated)


def clamp_min(value: Column, min_value: float) -> Column:
    """Clamp values to at least ``min_value``, preserving NaN and null."""
    return F.when(value < min_value, min_value).otherwise(value)


def sigmoid(value: Column) -> Column:
    """Compute ``1 / (1 + e^-value)``, which is 0 when the exponential overflows."""
    return 1.0 / (1.0 + F.exp(-value))


def to_boolean(value: Column) -> Column:
    """Return false for positive or negative zero and true for any other number, including NaN."""
    return value != 0


def to_integer(value: Column, integer_type: str) -> Column:
    """Truncate a double toward zero; null if it is non-finite or overflows ``integer_type``."""
    bound = 2.0 ** (_INTEGER_BITS[integer_type] - 1)
    return F.when((value + bound > -1) & (value < bound), value.cast(integer_type))


def is_integer(value: Column, integer_type: str) -> Column:
    """Check that a double is an integer within the range of ``integer_type``."""
    return to_integer(value, integer_type).isNotNull() & (value == F.rint(value))


def to_half(value: Column) -> Column:
    """Round to the nearest half-precision value, ties to even, and return it as a float."""
    magnitude = F.abs(value)
    exponent = F.floor(F.log2(F.greatest(magnitude, F.lit(_HALF_MIN_NORMAL))))
    spacing = F.pow(2.0, exponent - _HALF_FRACTION_BITS)
    rounded = F.when(magnitude < _HALF_OVERFLOW, F.rint(value / spacing) * spacing)
    return rounded.otherwise(value * math.inf).cast("float")

"""Cleaning, parsing and exact summation of quantities.

Totals are truncated and compared with zero, so floating-point rounding error could make a reorder
quantity nondeterministic. Quantities are therefore summed in fixed point with six decimal places.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    isnan,
    lit,
    signum,
    substring_index,
    trim,
    when,
)

EXACT_DECIMAL_TYPE = "decimal(28,6)"

_HIGH_PART_BASE = 2**32
_MILLIONTH = Decimal("0.000001")
_PLAIN_DECIMAL_PATTERN = r"\A *-?[0-9]{1,15}(\.[0-9]+)? *\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def finite_or_zero(number: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return finite_or_null(number).otherwise(0.0)


def nan_as_null(number: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(number), number)


def to_exact_decimal(number: Column) -> Column:
    """Cast a double to a decimal of scale 6, treating null and non-finite values as 0."""
    return finite_or_zero(number).cast(EXACT_DECIMAL_TYPE)


def null_as_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def exact_sum(number: Column) -> Column:
    """Sum doubles into a decimal of scale 6, treating null and non-finite values as 0.

    Multiples of 2**32, whole units and millionths are summed as three integers, which costs little
    more per row than a floating-point sum. The decimal conversion happens only once per group.
    """
    value = finite_or_zero(number)
    high_part = (value / _HIGH_PART_BASE).cast("long")
    remainder = value - high_part * float(_HIGH_PART_BASE)
    low_part = remainder.cast("long")
    millionths = ((remainder - low_part) * 1e6 + signum(value) * 0.5).cast("long")
    int_sum = F.sum(high_part) * lit(Decimal(_HIGH_PART_BASE)) + F.sum(low_part)
    return null_as_zero(int_sum + F.sum(millionths) * lit(_MILLIONTH)).cast(
        EXACT_DECIMAL_TYPE
    )


def array_sum(numbers: Column) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def truncate_int(number: Column) -> Column:
    """Truncate toward zero: 15.9 becomes 15 and -2.5 becomes -2."""
    return number.cast("long")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient of two integers or decimals, truncated toward zero."""
    return call_function("div", dividend, divisor)


def extract_decimal_string(text: Column) -> Column:
    """Return the trimmed text if it is a plain decimal such as ``-12`` or ``15.9``, else null.

    The result stays a string so that callers can cast it without an intermediate double.
    """
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), trim(text))


def whole_units(text: Column) -> Column:
    """Parse a plain decimal and truncate it toward zero, returning null for any other text."""
    return substring_index(extract_decimal_string(text), ".", 1).cast("long")

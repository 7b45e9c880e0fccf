"""Price and ratio expressions. Invalid strings and division by zero return null, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_extract,
    try_divide,
    try_multiply,
    when,
)

from shelfpulse.functions.text import SPACE
from shelfpulse.schemas import PRICE

# ASCII digits with an optional sign, decimal point and exponent. Spark's cast also accepts 'NaN' and '1d'.
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Storefronts do not specify a unit, so amounts above this threshold are assumed to be in cents.
CENTS_THRESHOLD = 100

# Tolerance for floating-point error when comparing computed ratios.
FLOAT_TOLERANCE = 1e-12


def _extract_number_text(text: Column | str) -> Column:
    return regexp_extract(text, rf"\A{SPACE}*({DECIMAL_NUMBER}){SPACE}*\z", 1)


def parse_number(text: Column | str) -> Column:
    """Parse a decimal string as a double, ignoring surrounding whitespace. Return null if it is invalid."""
    return _extract_number_text(text).try_cast("double")


def parse_price(text: Column | str) -> Column:
    """Parse a price, rounding to the nearest cent (half away from zero). Return null on invalid input or overflow."""
    number_text = _extract_number_text(text)
    # Short-circuit zero: a huge negative exponent would make the decimal cast compute a huge power of ten.
    return when(number_text.try_cast("double") == 0, lit(0).cast(PRICE)).otherwise(
        number_text.try_cast(PRICE)
    )


def to_major_units(amount: Column, cents_threshold: float = CENTS_THRESHOLD) -> Column:
    """Convert a storefront amount to major currency units, treating values above the threshold as cents."""
    return when(amount > cents_threshold, amount / 100).otherwise(amount)


def cents(price: str) -> Column:
    """Convert a decimal price column to integer cents."""
    return (col(price) * 100).cast("long")


def mean_price(price: Column | str) -> Column:
    """Aggregate a decimal price to its mean. The sum is exact, so the result is independent of row order."""
    return try_divide(F.sum(price).cast("double"), count(price))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is zero."""
    return try_divide(try_multiply(numerator, lit(100.0)), denominator)


def is_finite(column: Column | str) -> Column:
    """Check that a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(column) < math.inf


def has_variation(column: Column | str) -> Column:
    """Return an aggregate that checks whether the values differ by more than ``FLOAT_TOLERANCE``."""
    return F.max(column) - F.min(column) > FLOAT_TOLERANCE

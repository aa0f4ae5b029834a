"""Number parsing and numerically safe arithmetic."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    exp,
    lit,
    log1p,
    try_divide,
    when,
)

# Stricter than a cast, which also accepts 'NaN', '12d' and hexadecimal floats.
_NUMERIC_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_BLANK_PATTERN = r"\A\s*+\z"


def is_blank(text: Column) -> Column:
    """Return whether a string is empty or contains only ASCII whitespace."""
    return text.rlike(_BLANK_PATTERN)


def is_finite(number: Column) -> Column:
    """Return whether a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def parse_number(text: Column) -> Column:
    """Parse a decimal string with optional padding and exponent; null if invalid or not finite."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMERIC_PATTERN) & is_finite(value), value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_off_float_error(difference: Column) -> Column:
    """Round a difference so that floating-point error cannot push it past a threshold it equals."""
    return F.round(difference, 12)


def exact_fraction(proportion: float) -> Fraction:
    """Convert a proportion to its intended decimal fraction, so that 0.07 of 100 is exactly 7."""
    if not 0 <= proportion <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {proportion}")
    return Fraction(proportion).limit_denominator(1_000_000)


def ceil_fraction_of(count: Column, proportion: float) -> Column:
    """Compute ``ceil(count * proportion)`` using integer arithmetic."""
    numerator, denominator = exact_fraction(proportion).as_integer_ratio()
    return call_function("div", count * numerator + (denominator - 1), lit(denominator))


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1.0 / (1.0 + exp(-logit))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflowing on large values."""
    return when(value > 0, value).otherwise(0.0) + log1p(exp(-F.abs(value)))

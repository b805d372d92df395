"""Exact rounding and strict number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide two integers and return a decimal rounded half away from zero.

    Decimal division keeps 18 places, so an exact tie such as 2.675 is preserved, which is not
    guaranteed with doubles. Returns null if the denominator is zero.
    """
    decimal_type = "decimal(20,0)"
    return F.round(
        F.try_divide(numerator.cast(decimal_type), denominator.cast(decimal_type)),
        digits,
    )


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double rounded to one decimal place, for reporting."""
    return rounded_ratio(total, count, 1).cast("double")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to one decimal; 0 for a zero or null total."""
    return F.coalesce(rounded_mean(part * 100, total), F.lit(0.0))


def round_binary(value: Column, digits: int) -> Column:
    """Round the exact binary value of a double, ties to even, like Python's ``round``.

    ``bround`` rounds the double's shortest decimal representation instead, which differs for
    near-tie values such as 0.28245. Scaling such a value can produce an exact tie, so the
    multiplication's rounding error is computed exactly (Dekker, 1971) and used to break it.
    """
    scale = float(10**digits)
    scaled = value * scale
    split_product = value * float(2**27 + 1)
    high_bits = split_product - (split_product - value)
    error = (high_bits * scale - scaled) + (value - high_bits) * scale
    correction = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(error) / 2
    ).otherwise(0.0)
    return F.when(
        F.abs(scaled) < 2**52, F.rint(scaled + correction) / scale
    ).otherwise(value)


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(value) < float("inf")


def parse_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a decimal number with an optional exponent; null if invalid or not finite."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & is_finite(value), value)

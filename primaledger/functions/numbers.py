"""Numeric parsing and handling of missing or non-finite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

# These patterns are stricter than Spark's casts, which accept values such as " 7" and "1.5d".
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a bigint, returning null on invalid input or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column, default: float | None = None) -> Column:
    """Parse a double, allowing an exponent and surrounding spaces. Return `default` if invalid."""
    # Digits, signs, "." and space all sort before ":", so alphabetic values skip the regex.
    number = when((text < ":") & text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return number if default is None else coalesce(number, lit(default))


def zero_to_null(number: Column) -> Column:
    """Replace 0 and -0.0, the offices' placeholder for missing values, with null. Preserve NaN."""
    return when(number != 0, number)


def is_finite(number: Column) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < math.inf

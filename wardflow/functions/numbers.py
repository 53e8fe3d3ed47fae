"""Strict numeric parsing and null-safe, overflow-safe arithmetic.

A plain ``try_cast`` is too permissive for dirty data: it parses ``7d`` as 7 and ``nan`` as NaN, which compares greater
than every other number.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    regexp_extract,
    regexp_like,
    try_divide,
    when,
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_decimal(text: Column) -> Column:
    """Return whether the text is an ASCII number with an optional sign, fraction and exponent."""
    return regexp_like(text, lit(_DECIMAL_PATTERN))


def is_finite(number: Column) -> Column:
    """Return false for NaN and for positive or negative infinity."""
    return F.abs(number) <= sys.float_info.max


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Return null for invalid input or 64-bit overflow."""
    return when(regexp_like(text, lit(_INTEGER_PATTERN)), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse an ASCII decimal number as a double. Return null for invalid or non-finite input."""
    number = text.try_cast("double")
    return when(is_decimal(text) & is_finite(number), number)


def widen_to_decimal(integer: Column) -> Column:
    """Cast a bigint to a decimal so sums do not overflow. Convert the result back with ``try_cast("bigint")``."""
    return integer.cast("decimal(28, 0)")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def range_midpoint(text: Column) -> Column:
    """Return the floored midpoint of the first ``a-b`` range in the text, or null if none: ``[70-80)`` gives 75."""
    pattern = "(?<![0-9])([0-9]++)-([0-9]++)"
    low, high = (
        regexp_extract(text, pattern, group).try_cast("decimal(30, 0)")
        for group in (1, 2)
    )
    return floor((low + high) / 2).try_cast("bigint")

"""Finite-value checks and strict parsing of numeric strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, rint, when

# Stricter than a cast, which would also accept surrounding whitespace, "1d", "0x1p3" and "NaN".
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_finite(number: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` in decimal or scientific notation as a finite double. Return null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def parse_whole(text: Column) -> Column:
    """Parse ``text`` as a bigint, also accepting forms such as ``3.0`` and ``3e2``. Return null if invalid."""
    number = text.try_cast("double")
    integer = when(
        (number == rint(number)) & (F.abs(number) < 2.0**63), number.try_cast("bigint")
    )
    return when(text.rlike(DECIMAL_PATTERN), coalesce(text.try_cast("bigint"), integer))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))

"""Overvalued and undervalued signals derived from the relative strength index (RSI)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tickframe.columns import RSI
from tickframe.functions.numbers import finite_or_null


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


@dataclass(frozen=True)
class RsiBounds:
    """RSI thresholds. Values strictly outside the bounds are extreme; null, NaN and infinite values never are.

    With ``decimals`` set, the RSI is rounded first, so that floating-point noise cannot push a value that
    lies exactly on a bound across it.
    """

    lower: float = 30.0
    upper: float = 70.0
    decimals: int | None = None

    def __post_init__(self) -> None:
        if self.lower > self.upper:
            raise ValueError(
                f"the lower RSI bound ({self.lower}) is above the upper one ({self.upper})"
            )

    def value(self) -> Column:
        rsi = finite_or_null(col(RSI))
        return rsi if self.decimals is None else F.round(rsi, self.decimals)

    def overvalued(self) -> Column:
        return self.value() > self.upper

    def undervalued(self) -> Column:
        return self.value() < self.lower

    def extreme(self) -> Column:
        """Return whether the RSI is outside the bounds. The logically redundant prefilter enables predicate pushdown."""
        rsi = col(RSI)
        tolerance = 0 if self.decimals is None else 10.0**-self.decimals
        prefilter = (rsi > self.upper - tolerance) | (rsi < self.lower + tolerance)
        return prefilter & (self.overvalued() | self.undervalued())

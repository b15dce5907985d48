"""Input readers and fixed timestamps shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from tickframe.operators.points import filter_finite_points, to_numeric_points
from tickframe.sources import quotes
from tickframe.sources.tables import read_table

# End times of the tick, quote and point histories, and the as-of time for the metrics archive (all UTC).
TICKS_STOP = datetime(2024, 3, 8)
QUOTES_STOP = datetime(2024, 2, 27)
POINTS_STOP = datetime(2024, 3, 1, 10, 1)
NOW = datetime(2024, 3, 5)

# Warm-up end time and stop time for gap filling live ticks.
LIVE_START = datetime(2024, 3, 8, 11, 58)
LIVE_STOP = datetime(2024, 3, 8, 12, 5)


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived ticks that have a finite price."""
    return filter_finite_points(read_table(spark, data_dir, "prices"))


def points(spark: SparkSession, data_dir: str, **extra: Column) -> DataFrame:
    """Read valid point records and flatten them into numeric points."""
    return to_numeric_points(read_table(spark, data_dir, "data_points"), extra)


def read_quote_points(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the quote history as ask, bid and volume points."""
    return quotes.quotes_to_points(
        quotes.parse_quotes(read_table(spark, data_dir, "quote_lines")), keep=keep
    )

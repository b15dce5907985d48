"""Views of the archive tables for dashboards and notebooks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, greatest, lit, row_number

from tickframe.columns import SYMBOL_KEYS
from tickframe.functions.numbers import finite_or_null
from tickframe.functions.signals import RsiBounds, flag
from tickframe.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    midnight,
    shift_timestamp,
    to_utc_ntz,
)
from tickframe.operators.lookup import Lookup
from tickframe.operators.ordering import with_time_steps
from tickframe.operators.points import filter_time_range, filter_series, union_series


def get_latest_rows_per_series(
    df: DataFrame, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Return the rows at each series' latest timestamp, including ties. Uses a semi join instead of a window sort."""
    latest_timestamps = Lookup.of(df.groupBy(*keys).agg(F.max("ts").alias("ts")))
    return latest_timestamps.attach(df, [*keys, "ts"], "left_semi")


def get_latest_n_rows(df: DataFrame, n: int, tie_break: Sequence[str]) -> DataFrame:
    """Return the latest ``n`` rows across all series, numbered from 1 in ``row_no``."""
    sort_cols = [desc("ts"), *tie_break]
    return (
        df.orderBy(*sort_cols)
        .limit(n)
        .select(row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), "*")
    )


def filter_initial_period(
    df: DataFrame, duration: timedelta, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Keep rows less than ``duration`` after the first timestamp of their series."""
    period_ends = Lookup.of(
        df.groupBy(*keys).agg(
            shift_timestamp(F.min("ts"), duration).alias("period_end")
        )
    )
    return period_ends.attach(df, keys).filter("ts < period_end").drop("period_end")


def get_chart_data(
    df: DataFrame,
    start: datetime,
    end: datetime,
    columns: Sequence[str],
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return chart data from ``start`` to ``end`` inclusive. ``step`` gives the time order within each symbol."""
    filtered_df = filter_time_range(
        filter_series(df, "symbol", symbols), start, end + MICROSECOND
    )
    return with_time_steps(filtered_df, SYMBOL_KEYS).select(
        "symbol", "ts", "step", *columns
    )


def get_day_in_local_time(
    df: DataFrame, day: date, utc_offset_hours: float
) -> DataFrame:
    """Return the rows for one UTC date, replacing ``ts`` with ``local_ts``, the local time at a fixed UTC offset."""
    day_df = filter_time_range(df, midnight(day), midnight(day) + DAY)
    return day_df.withColumn(
        "ts", to_utc_ntz(shift_timestamp("ts", utc_offset_hours * HOUR))
    ).withColumnRenamed("ts", "local_ts")


def get_distinct_series(df: DataFrame, keys: Sequence[str] = SYMBOL_KEYS) -> DataFrame:
    return df.select(*keys).distinct()


def compute_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count and time range per table and symbol, alongside those of the whole table."""
    combined_df = union_series(
        *(
            df.select(lit(name).alias("table_name"), "symbol", "ts")
            for name, df in tables.items()
        )
    )
    symbol_stats_df = combined_df.groupBy("table_name", "symbol").agg(
        count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    table_stats_df = symbol_stats_df.groupBy("table_name").agg(
        F.sum("row_count").alias("table_rows"),
        F.min("first_ts").alias("table_first_ts"),
        F.max("last_ts").alias("table_last_ts"),
    )
    return symbol_stats_df.join(broadcast(table_stats_df), "table_name")


def with_rsi_signals(
    metrics_df: DataFrame, bounds: RsiBounds = RsiBounds()
) -> DataFrame:
    """Add the 0/1 columns ``overvalued``, ``undervalued`` and ``rsi_condition`` (1 if either is set)."""
    return metrics_df.withColumns(
        {
            "overvalued": flag(bounds.overvalued()),
            "undervalued": flag(bounds.undervalued()),
            "rsi_condition": flag(bounds.extreme()),
        }
    )


def build_reliability_report(
    metrics_df: DataFrame,
    errors_df: DataFrame,
    threshold: float,
    bounds: RsiBounds = RsiBounds(),
) -> DataFrame:
    """Combine RSI signals with the model's anomaly flags for every symbol and timestamp in either table.

    A signal is trusted when the recent window has a low reconstruction error, which suggests normal market
    conditions. A table's flags are null where it has no matching row. A single aggregation both deduplicates the
    rows and aligns the two tables.
    """
    error = finite_or_null(col("reconstruction_error"))
    signals_df = with_rsi_signals(metrics_df, bounds).select(
        "symbol", "ts", bounds.value().alias("rsi"), "overvalued", "undervalued"
    )
    anomaly_flags_df = errors_df.select(
        "symbol",
        "ts",
        error.alias("reconstruction_error"),
        flag(error > threshold).alias("unreliable_rsi"),
    )
    combined_df = union_series(signals_df, anomaly_flags_df)
    report_df = combined_df.groupBy("symbol", "ts").agg(
        *(F.max(name).alias(name) for name in combined_df.columns[2:])
    )
    is_trusted = (greatest("overvalued", "undervalued") == 1) & (
        col("reconstruction_error") <= threshold
    )
    return report_df.withColumn("rsi_trusted", is_trusted.eqNullSafe(True))

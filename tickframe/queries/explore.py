"""Exploratory queries over the archive tables for dashboards and notebooks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from tickframe.columns import BAND_METRICS, MODEL_FEATURES, RSI, SYMBOL_KEYS
from tickframe.functions.signals import RsiBounds
from tickframe.functions.times import HOUR, MINUTE
from tickframe.model.thresholds import DEFAULT_THRESHOLD
from tickframe.operators import distributions, explore
from tickframe.operators.distributions import unpivot_metrics
from tickframe.operators.ordering import compute_successive_differences
from tickframe.queries import inputs
from tickframe.sources.tables import read_table

SUMMARY_METRICS = (RSI, *MODEL_FEATURES)
METRIC_GROUP_KEYS = ("symbol", "metric")
FIVE_NUMBER_SUMMARY = ("min_value", *distributions.QUARTILES, "max_value")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_history")


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick for each symbol, including ties."""
    return explore.get_latest_rows_per_series(read_table(spark, data_dir, "prices"))


def latest_metrics_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 17 most recent rows of the metrics archive."""
    columns = ["symbol", "simple_moving_average", "log_rtn", RSI]
    return explore.get_latest_n_rows(
        _history(spark, data_dir).select("ts", *columns), 17, tie_break=columns
    )


def series_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's price, indicators and bands from one hour to five minutes before ``inputs.NOW``."""
    columns = ["bar_last", *SUMMARY_METRICS, *BAND_METRICS]
    return explore.get_chart_data(
        _history(spark, data_dir), inputs.NOW - HOUR, inputs.NOW - 5 * MINUTE, columns
    )


def day_slice_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one UTC day of ticks in local time (UTC+10)."""
    return explore.get_day_in_local_time(
        read_table(spark, data_dir, "prices"), date(2024, 3, 7), utc_offset_hours=10
    )


def leading_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first hour of each symbol's metrics, flagging rows with an extreme RSI."""
    first_hour_df = explore.with_rsi_signals(
        explore.filter_initial_period(_history(spark, data_dir), HOUR)
    )
    return first_hour_df.select("symbol", "ts", *SUMMARY_METRICS, "rsi_condition")


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct symbols in ``prices``, for a dashboard's symbol selector."""
    return explore.get_distinct_series(read_table(spark, data_dir, "prices"))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range per symbol for each of the three archive tables."""
    table_names = ("prices", "metric_history", "recon_errors")
    return explore.compute_coverage(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def describe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of five metrics per symbol."""
    summary_df = distributions.describe(
        unpivot_metrics(_history(spark, data_dir), SUMMARY_METRICS, SYMBOL_KEYS),
        METRIC_GROUP_KEYS,
    )
    return summary_df.select(
        *METRIC_GROUP_KEYS, "value_count", "mean", "std_dev", *FIVE_NUMBER_SUMMARY
    )


def describe_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of five metrics per symbol in a single pass."""
    unpivoted_df = unpivot_metrics(
        _history(spark, data_dir), SUMMARY_METRICS, SYMBOL_KEYS
    )
    summary_df = distributions.describe_approx(unpivoted_df, METRIC_GROUP_KEYS)
    return summary_df.select(*METRIC_GROUP_KEYS, "value_count", *FIVE_NUMBER_SUMMARY)


def metric_histogram_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of five metrics over extreme-RSI rows, flagging bins outside the 95 percent band."""
    extreme_rsi_df = _history(spark, data_dir).filter(RsiBounds().extreme())
    return distributions.compute_histogram_with_outliers(
        unpivot_metrics(extreme_rsi_df, SUMMARY_METRICS, SYMBOL_KEYS), METRIC_GROUP_KEYS
    )


def tick_interval_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-symbol histogram of the intervals between consecutive ticks, in milliseconds."""
    intervals_df = compute_successive_differences(
        read_table(spark, data_dir, "prices"), unix_micros("ts"), SYMBOL_KEYS
    )
    intervals_ms_df = intervals_df.withColumn("value", col("value") / 1000)
    return distributions.compute_histogram(
        intervals_ms_df, SYMBOL_KEYS
    ).withColumnRenamed("value_count", "interval_count")


def returns_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's distribution of tick-to-tick price changes, with raw and tail-boosted frequencies."""
    returns_df = compute_successive_differences(
        inputs.ticks(spark, data_dir), col("value"), SYMBOL_KEYS, first=0.0
    )
    frequencies_df = distributions.with_frequencies(
        distributions.compute_histogram(returns_df, SYMBOL_KEYS), SYMBOL_KEYS
    )
    return frequencies_df.withColumnRenamed("value_count", "return_count")


def rsi_reliability_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's overvalued and undervalued signals and their reliability based on reconstruction error."""
    errors_df = read_table(spark, data_dir, "recon_errors")
    report_df = explore.build_reliability_report(
        _history(spark, data_dir), errors_df, DEFAULT_THRESHOLD
    )
    return report_df.select(
        "symbol", "ts", "overvalued", "undervalued", "unreliable_rsi", "rsi_trusted"
    )

"""Queries for per-series bars, gap filling and sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lead,
    least,
    lit,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
    zip_with,
)

from tickframe.columns import BAR_METRICS, SERIES_KEYS, SYMBOL_KEYS
from tickframe.functions import readings
from tickframe.functions.times import MINUTE, SECOND, Grid
from tickframe.operators import gap_fill, points, sequences
from tickframe.operators.bars import bars, get_latest_points
from tickframe.operators.distributions import describe
from tickframe.operators.gap_fill import Exclusions, FillPolicy, fill_points
from tickframe.operators.holistic import HolisticAggregate, compute_holistic_bars
from tickframe.queries import inputs
from tickframe.sources.tables import read_table
from tickframe.storage import materialize

SEQUENCE_METRICS = ("data_point_count", "bar_min", "bar_max", "bar_first", "bar_last")


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into one-second bars per symbol."""
    bars_df = bars(inputs.ticks(spark, data_dir), SECOND, SYMBOL_KEYS)
    return bars_df.select("symbol", "window_start", "window_end", *BAR_METRICS)


def typed_point_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings of any numeric type into one-second bars, with an exact sum for all-integer bars."""
    points_df = inputs.points(spark, data_dir, whole=readings.integer_value())
    exact_sum = when(
        count("whole") == count("*"), F.sum(col("whole").cast("decimal(38,0)"))
    )
    return bars(points_df, SECOND, extra={"integer_sum": exact_sum}).select(
        *SERIES_KEYS,
        "window_start",
        *BAR_METRICS[:6],
        "integer_sum",
        "is_all_gap_fill",
        "has_gap_fill",
    )


def latest_point_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to its latest point per five-second window."""
    points_df = inputs.points(spark, data_dir, record_id=col("record_id")).drop(
        "is_gap_fill"
    )
    latest_df = get_latest_points(points_df, 5 * SECOND, tie_break=["record_id"])
    return latest_df.select(*SERIES_KEYS, "window_start", "record_id", "ts", "value")


def merge_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge tags across all properties per instrument and minute, keeping the latest value of each tag."""
    points_df = inputs.points(
        spark, data_dir, record_id=col("record_id"), metadata=col("metadata")
    )
    tags_df = points.merge_metadata(
        points_df, MINUTE, ["major_key"], tie_break=["record_id"]
    )
    return tags_df.select("major_key", "window_start", "name", "value")


def median(ticks_df: DataFrame, bar: Sequence[str]) -> DataFrame:
    return describe(ticks_df, bar, {"median_value": 0.5}).select(*bar, "median_value")


def time_weighted_mean(ticks_df: DataFrame, bar: Sequence[str]) -> DataFrame:
    """Compute each bar's mean, weighting values by the time until the next tick or the end of the bar.

    Ticks with the same timestamp are deduplicated to the largest value, which sorts last.
    """
    deduplicated_df = ticks_df.groupBy(*bar, "ts").agg(F.max("value").alias("value"))
    valid_until = coalesce(
        lead("ts").over(Window.partitionBy(*bar).orderBy("ts")), "window_end"
    )
    weighted_df = deduplicated_df.withColumn(
        "held", unix_micros(valid_until) - unix_micros("ts")
    )
    mean = F.sum(col("value") * col("held")) / F.sum("held")
    return weighted_df.groupBy(*bar).agg(
        least(greatest(mean, F.min("value")), F.max("value")).alias(
            "time_weighted_mean"
        )
    )


def time_weighted_mean_in_memory(grid: Grid) -> Column:
    sorted_ticks = sort_array(
        collect_list(struct(unix_micros("ts").alias("time"), "value"))
    )
    window_end = unix_micros(grid.start(grid.bucket(F.min("ts")) + 1))
    next_times = array_append(
        F.slice(sorted_ticks["time"], 2, size(sorted_ticks)), window_end
    )
    weighted_values = zip_with(
        sorted_ticks,
        next_times,
        lambda tick, next_time: tick["value"] * (next_time - tick["time"]),
    )
    mean = aggregate(weighted_values, lit(0.0), lambda acc, x: acc + x) / (
        window_end - unix_micros(F.min("ts"))
    )
    return least(greatest(mean, F.min("value")), F.max("value"))


def custom_bar_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars with two custom aggregates: the median and the time-weighted mean."""
    custom_aggregates = {
        "median_value": HolisticAggregate(F.median("value"), median),
        "time_weighted_mean": HolisticAggregate(
            time_weighted_mean_in_memory(Grid(MINUTE)), time_weighted_mean
        ),
    }
    bars_df = compute_holistic_bars(
        inputs.ticks(spark, data_dir), MINUTE, custom_aggregates, SYMBOL_KEYS
    )
    return bars_df.select(
        "symbol", "window_start", "data_point_count", "bar_last", *custom_aggregates
    )


def gap_fill_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's last price into empty one-second windows for up to one minute."""
    return fill_points(
        inputs.ticks(spark, data_dir), SECOND, FillPolicy(limit=MINUTE), SYMBOL_KEYS
    )


def gap_fill_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill quote points into every empty one-minute window up to the end of the history."""
    return _fill_until_stop(
        materialize(inputs.read_quote_points(spark, data_dir), "points")
    )


def suppress_early_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled quote points, excluding a ten-minute warm-up period from the earliest quote."""
    points_df = materialize(inputs.read_quote_points(spark, data_dir), "points")
    earliest_time = points.get_earliest_time(points_df) or inputs.QUOTES_STOP
    return gap_fill.drop_warmup_period(
        _fill_until_stop(points_df), earliest_time + 10 * MINUTE
    )


def _fill_until_stop(points_df: DataFrame) -> DataFrame:
    return fill_points(points_df, MINUTE, FillPolicy(until=inputs.QUOTES_STOP))


def gap_fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill gaps with a five-second limit. Filled points inherit the previous point's type and tags."""
    inherited_columns = {
        "record_id": col("record_id"),
        "value_type": readings.value_type(),
        "metadata": col("metadata"),
    }
    policy = FillPolicy(limit=5 * SECOND, carry=False)
    filled_df = fill_points(
        inputs.points(spark, data_dir, **inherited_columns),
        2 * SECOND,
        policy,
        tie_break=["record_id"],
    )
    return filled_df.select(
        "record_id",
        "ts",
        *SERIES_KEYS,
        "value",
        "value_type",
        "is_gap_fill",
        "metadata",
    )


def gap_fill_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill points for up to one minute. Series in ``fill_exclusions`` are zero-filled instead."""
    policy = FillPolicy(
        limit=MINUTE,
        exclusions=Exclusions.of(read_table(spark, data_dir, "fill_exclusions")),
    )
    return fill_points(inputs.points(spark, data_dir), SECOND, policy)


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's five-second bars into sliding one-minute sequences, including partial ones."""
    bars_df = bars(inputs.ticks(spark, data_dir), 5 * SECOND, SYMBOL_KEYS)
    return sequences.build_sliding_sequences(
        bars_df, MINUTE, 5 * SECOND, SEQUENCE_METRICS, SYMBOL_KEYS
    )


def tumbling_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's one-second bars into non-overlapping 30-second sequences."""
    return sequences.build_tumbling_sequences(
        tick_bars(spark, data_dir), 30 * SECOND, SEQUENCE_METRICS, SYMBOL_KEYS
    )

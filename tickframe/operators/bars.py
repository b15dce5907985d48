"""Bar aggregation: one row per series and tumbling window."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, max_by, struct, unix_millis, when

from tickframe.columns import SERIES_KEYS
from tickframe.functions.numbers import floor_div
from tickframe.functions.projections import alias_columns
from tickframe.functions.times import SECOND, Grid, shift_timestamp
from tickframe.operators.blocks import (
    BLOCK_END,
    BLOCK_START,
    Blocks,
    compute_block_size,
    replicate_to_blocks,
    with_buckets,
)
from tickframe.session import estimate_partitions, spread

# An aggregation that needs its own query plan. Takes the points and the bar key columns; returns one row per bar.
SummaryFunction = Callable[[DataFrame, Sequence[str]], DataFrame]

# Memory multiplier: a task that aggregates locally holds both the points and their partial aggregates.
AGGREGATE_GROWTH = 2


def bars(
    points: DataFrame,
    bar_length: timedelta,
    keys: Sequence[str] = SERIES_KEYS,
    extra: Mapping[str, Column] | None = None,
    summaries: Sequence[SummaryFunction] = (),
) -> DataFrame:
    """Aggregate points into bars.

    The standard aggregates need one shuffle; see ``aggregate_by_window``. ``extra`` adds named custom aggregates
    to the same pass. Use ``summaries`` (batch only) for anything a single Column cannot express, such as a pandas
    aggregate or one that depends on the order of a bar's points.
    """
    result = aggregate_by_window(
        points, bar_length, keys, {**bar_aggregates(points), **(extra or {})}
    )
    join_keys = [*keys, "window_start", "window_end"]
    for summary_fn in summaries:
        result = result.join(
            summary_fn(with_window_bounds(points, bar_length), join_keys),
            join_keys,
            "left",
        )
    return result


def aggregate_bars_in_blocks(
    points: DataFrame,
    keys: Sequence[str],
    grid: Grid,
    history: int,
    extra: Mapping[str, Column] | None = None,
    growth_factor: int = AGGREGATE_GROWTH,
) -> Blocks:
    """Partition points by block and aggregate within each partition, so the resulting bars need no shuffle.

    One task receives all of a block's points, with no upper bound; use ``get_max_points_per_block`` to check they fit.
    ``growth_factor`` is the memory needed to process these blocks, as a multiple of the input size.
    """
    block_size = compute_block_size(history)
    bucket = grid.bucket("ts")
    replicated_df = replicate_to_blocks(
        points,
        floor_div(bucket, block_size),
        floor_div(bucket + history, block_size),
        block_size,
    )
    partitioned_df = spread(
        replicated_df.drop(BLOCK_END),
        estimate_partitions(points, growth_factor),
        *keys,
        BLOCK_START,
    )
    grouped = partitioned_df.withColumn("window_start", grid.floor("ts")).groupBy(
        "window_start", *keys, BLOCK_START
    )
    bars_df = with_buckets(
        grouped.agg(*alias_columns({**bar_aggregates(points), **(extra or {})})), grid
    )
    return Blocks(
        bars_df.withColumn(BLOCK_END, col(BLOCK_START) + block_size),
        tuple(keys),
        grid,
        history,
    )


def get_max_points_per_block(
    points: DataFrame, keys: Sequence[str], grid: Grid, history: int
) -> int:
    """Return the point count of the largest block, excluding replicated history. Triggers a Spark job."""
    block_id = floor_div(grid.bucket("ts"), compute_block_size(history))
    point_counts = points.groupBy(block_id, *keys).agg(
        F.count("*").alias("block_points")
    )
    return point_counts.agg(F.max("block_points")).first()[0] or 0


def with_window_bounds(points: DataFrame, length: timedelta) -> DataFrame:
    """Add the start and end of the tumbling window that contains each point."""
    start = Grid(length).floor("ts")
    return points.withColumns(
        {"window_start": start, "window_end": shift_timestamp(start, length)}
    )


def bar_aggregates(points: DataFrame, only: Column | None = None) -> dict[str, Column]:
    """Return the standard aggregate expressions for ``points``, optionally filtered by the predicate ``only``.

    First and last are ordered by timestamp, then value, so the result is independent of input order.
    """

    def apply_filter(column: Column) -> Column:
        return column if only is None else when(only, column)

    value = col("value")
    is_fill = (
        col("is_gap_fill").eqNullSafe(True) if "is_gap_fill" in points.columns else None
    )
    count = F.count(apply_filter(value))
    timestamped_value = apply_filter(struct("ts", "value"))
    first = F.min(timestamped_value)
    last = F.max(timestamped_value)
    is_all_gap_fill = lit(False) if is_fill is None else bool_and(apply_filter(is_fill))
    return {
        "data_point_count": count,
        "bar_sum": F.sum(apply_filter(value)),
        "bar_min": F.min(apply_filter(value)),
        "bar_max": F.max(apply_filter(value)),
        "bar_first": first["value"],
        "bar_last": last["value"],
        "first_timestamp": unix_millis(first["ts"]),
        "last_timestamp": unix_millis(last["ts"]),
        "has_gap_fill": is_all_gap_fill & (count == 1),
        "is_all_gap_fill": is_all_gap_fill,
    }


def single_point_metrics(value: Column, ts: Column, is_fill: bool) -> dict[str, Column]:
    """Return the standard metrics for a bar that contains a single point."""
    return {
        "data_point_count": lit(1).cast("bigint"),
        **dict.fromkeys(
            ("bar_sum", "bar_min", "bar_max", "bar_first", "bar_last"), value
        ),
        **dict.fromkeys(("first_timestamp", "last_timestamp"), unix_millis(ts)),
        **dict.fromkeys(("has_gap_fill", "is_all_gap_fill"), lit(is_fill)),
    }


def build_single_point_bars(
    points: DataFrame, bar_length: timedelta, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Build bars without a shuffle, for a derived series that has at most one point per window."""
    metrics = single_point_metrics(col("value"), col("ts"), is_fill=False)
    return with_window_bounds(points, bar_length).select(
        *keys, "window_start", "window_end", *alias_columns(metrics)
    )


def aggregate_by_window(
    df: DataFrame,
    length: timedelta,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Apply named aggregates to each series and tumbling window of ``ts``.

    With map-side aggregation, even a high-volume series shuffles only one row per window and input split. Windows
    of a second or less barely reduce the row count, and the session may have too few shuffle partitions for the
    result. In that case, a large input is first repartitioned according to its size.
    """
    windowed_df = df.withColumn("window_start", Grid(length).floor("ts"))
    if length <= SECOND and (
        num_partitions := estimate_partitions(df, AGGREGATE_GROWTH)
    ):
        windowed_df = windowed_df.repartition(num_partitions, "window_start", *keys)
    # Group by the window first, because Spark's sort resolves most comparisons on the first column.
    grouped = windowed_df.groupBy("window_start", *keys)
    return grouped.agg(*alias_columns(aggregates)).select(
        *keys,
        "window_start",
        shift_timestamp("window_start", length).alias("window_end"),
        *aggregates,
    )


def get_latest_points(
    points: DataFrame,
    length: timedelta,
    keys: Sequence[str] = SERIES_KEYS,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return the latest point per series and window. Ties are broken by highest value, then by ``tie_break``."""
    order_cols = ["ts", "value", *tie_break]
    passthrough_cols = [
        name for name in points.columns if name not in (*keys, *order_cols)
    ]
    latest_point = (
        max_by(struct(*order_cols, *passthrough_cols), struct(*order_cols))
        if passthrough_cols
        else F.max(struct(*order_cols))
    )
    return aggregate_by_window(points, length, keys, {"point": latest_point}).select(
        *keys, "window_start", "window_end", "point.*"
    )

"""Gap filling: generate one synthetic point for each empty window that follows real data.

A fill point is timestamped at the last millisecond of its window. A series is never backfilled before its first
point, but filling continues past its last. Fill points do not reset the fill limit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from tickframe.columns import SERIES_KEYS
from tickframe.functions.numbers import floor_div
from tickframe.functions.projections import alias_columns
from tickframe.functions.times import Grid, timestamp_literal, last_millisecond
from tickframe.operators.bars import get_latest_points, single_point_metrics
from tickframe.operators.blocks import (
    BLOCK_END,
    BLOCK_START,
    BUCKET,
    MIN_BLOCK_BUCKETS,
    Blocks,
    compute_block_size,
    replicate_to_blocks,
    with_buckets,
)
from tickframe.operators.lookup import Lookup
from tickframe.session import estimate_partitions, get_shuffle_partitions

FILLED = "filled"
ZEROED = "zeroed"


@dataclass(frozen=True)
class Exclusions:
    """Series that are zero-filled even when forward fill is enabled, such as traded quantities."""

    series: Lookup
    properties: Lookup

    @classmethod
    def of(cls, exclusions_df: DataFrame) -> Exclusions:
        """Build exclusions from ``major_key, minor_key`` rows. A null or empty major key matches every instrument."""
        is_wildcard = coalesce("major_key", lit("")) == ""
        series_df = exclusions_df.filter(~is_wildcard).select(
            *SERIES_KEYS, lit(True).alias("listed_series")
        )
        properties_df = exclusions_df.filter(is_wildcard).select(
            "minor_key", lit(True).alias("listed_property")
        )
        return cls(Lookup.of(series_df.distinct()), Lookup.of(properties_df.distinct()))

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add the boolean column ``flag_col``, true for rows of an excluded series."""
        df = self.properties.attach(
            self.series.attach(df, SERIES_KEYS, "left"), ["minor_key"], "left"
        )
        is_excluded = coalesce("listed_series", "listed_property", lit(False))
        return df.withColumn(flag_col, is_excluded).drop(
            "listed_series", "listed_property"
        )


@dataclass(frozen=True)
class FillPolicy:
    """Settings for the fill range and fill value.

    Set either ``limit``, the maximum duration to fill (rounded up to whole windows), or ``until``, a stop
    time up to which every gap is filled. Gaps are forward-filled, or zero-filled if ``carry`` is false.
    """

    limit: timedelta | None = None
    until: datetime | None = None
    carry: bool = True
    exclusions: Exclusions | None = None

    def __post_init__(self) -> None:
        if (self.limit is None) == (self.until is None):
            raise ValueError(
                "give either a fill limit or a stop time, not both or neither"
            )
        if self.limit is not None and self.limit < timedelta(0):
            raise ValueError(f"the fill limit ({self.limit}) must not be negative")

    def reach(self, grid: Grid) -> int:
        """Return the maximum number of buckets that can be filled after a bar."""
        if self.limit is None:
            raise ValueError(
                "this job needs a fill limit: fills up to a stop time have no bounded reach"
            )
        return grid.steps_covering(self.limit)

    def last_bucket(self, grid: Grid, bucket: Column) -> Column:
        """Return the last bucket that can be filled from a bar in ``bucket``."""
        return (
            bucket + self.reach(grid)
            if self.until is None
            else lit(grid.bucket_at(self.until) - 1)
        )


def fill_points(
    points_df: DataFrame,
    window_length: timedelta,
    policy: FillPolicy,
    keys: Sequence[str] = SERIES_KEYS,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return the unchanged input points plus fill points, which copy their other columns from the preceding point.

    Only the latest point of each window is shuffled; the input points pass through without a shuffle.
    """
    latest_df = get_latest_points(
        points_df.drop("is_gap_fill"), window_length, keys, tie_break
    )
    fills_df = generate_fill_points(
        partition_for_gap_fill(latest_df, keys, Grid(window_length), policy), policy
    )
    flagged_df = (
        points_df
        if "is_gap_fill" in points_df.columns
        else points_df.withColumn("is_gap_fill", lit(False))
    )
    return flagged_df.unionByName(fills_df)


def fill_bars(
    bars_df: DataFrame,
    bar_length: timedelta,
    policy: FillPolicy,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Gap-fill bars directly. Equivalent to aggregating gap-filled points, without generating those points."""
    return fill_blocks(
        partition_for_gap_fill(bars_df, keys, Grid(bar_length), policy), policy
    ).stitch()


def drop_warmup_period(points_df: DataFrame, start: datetime) -> DataFrame:
    """Drop points at or before ``start``. Apply after gap filling so the output begins with forward-filled values."""
    return points_df.filter(col("ts") > timestamp_literal(start))


def fill_blocks(
    blocks: Blocks,
    policy: FillPolicy,
    history: int = 0,
    aggregates: Mapping[str, Column] | None = None,
) -> Blocks:
    """Fill each empty bucket with a single-point bar, retaining ``history`` buckets for the next operator.

    ``aggregates`` are custom bar aggregates, evaluated on each fill as a point with ``ts``, ``value`` and
    ``is_gap_fill``. Any other non-standard column is null in a filled bar.
    """
    df = _replicate_over_gaps(blocks, policy, history)
    fill_cols = _fill_point_columns(df, blocks.grid, "bar_last")
    fill_metrics = single_point_metrics(
        fill_cols["value"], fill_cols["ts"], is_fill=True
    )
    group_keys = (*blocks.identity, BLOCK_END, BUCKET)
    if aggregates:
        fill_aggs = {f"{name}_of_fill": column for name, column in aggregates.items()}
        grouped = (
            df.withColumn("bar", struct("*"))
            .withColumns(fill_cols)
            .groupBy(*group_keys)
        )
        # Select the grouping keys directly, not from the struct, so Spark knows the block partitioning is preserved.
        value_cols = {
            name: col("bar")[name] for name in df.columns if name not in group_keys
        }
        df = grouped.agg(first("bar").alias("bar"), *alias_columns(fill_aggs)).select(
            *group_keys, *alias_columns(value_cols), *fill_aggs
        )
        fill_metrics.update(zip(aggregates, map(col, fill_aggs)))
    metrics = {
        name: when(col(FILLED), fill_metrics.get(name)).otherwise(col(name))
        for name in blocks.rows.columns
        if name not in group_keys
    }
    return replace(
        blocks, rows=df.select(*group_keys, *alias_columns(metrics)), history=history
    )


def generate_fill_points(blocks: Blocks, policy: FillPolicy) -> DataFrame:
    """Return only the fill points, given blocks that contain the latest point of each window."""
    gaps_df = _replicate_over_gaps(blocks, policy, history=0).filter(FILLED)
    fills_df = gaps_df.withColumns(_fill_point_columns(gaps_df, blocks.grid, "value"))
    return fills_df.drop(BUCKET, BLOCK_START, BLOCK_END, FILLED, ZEROED)


def _fill_point_columns(
    df: DataFrame, grid: Grid, last_value_col: str
) -> dict[str, Column]:
    zero = lit(0).cast(df.schema[last_value_col].dataType)
    return {
        "ts": last_millisecond(grid.start(col(BUCKET) + 1)),
        "value": when(col(ZEROED), zero).otherwise(col(last_value_col)),
        "is_gap_fill": lit(True),
    }


def _replicate_over_gaps(blocks: Blocks, policy: FillPolicy, history: int) -> DataFrame:
    """Replicate each row into the empty buckets that follow it, bounded by its block and the block's history."""
    bucket = col(BUCKET)
    gap_end = lead(BUCKET).over(blocks.in_time_order) - 1
    fill_end = least(
        gap_end, policy.last_bucket(blocks.grid, bucket), col(BLOCK_END) - 1
    )
    bucket_range = {
        "first": greatest(bucket, col(BLOCK_START) - history),
        "last": greatest(bucket, fill_end),
    }
    replicated_df = (
        blocks.rows.withColumn("extent", struct(*alias_columns(bucket_range)))
        .filter(col("extent.first") <= col("extent.last"))
        .withColumn("covered", explode(sequence("extent.first", "extent.last")))
        .withColumns({FILLED: col("covered") != bucket, BUCKET: col("covered")})
        .drop("extent", "covered")
    )
    if policy.carry and policy.exclusions:
        return policy.exclusions.mark(replicated_df, ZEROED)
    return replicated_df.withColumn(ZEROED, lit(not policy.carry))


def partition_for_gap_fill(
    bars_df: DataFrame,
    keys: Sequence[str],
    grid: Grid,
    policy: FillPolicy,
    history: int = 0,
    growth_factor: int = 1,
) -> Blocks:
    """Partition bars into blocks so that each block contains the source bar for its first gap.

    For a short fill limit, extending the history achieves this at no extra cost. Otherwise a gap may span many
    blocks, so the preceding bar is replicated to each of them and no task fills more than one block at a time.

    ``growth_factor`` is the memory that downstream steps need, as a multiple of the input size.
    """
    num_partitions = estimate_partitions(bars_df, growth_factor)
    if policy.limit is not None and policy.reach(grid) <= MIN_BLOCK_BUCKETS:
        return Blocks.cut(bars_df, keys, grid, history + policy.reach(grid)).shuffled(
            num_partitions
        )
    blocks = Blocks.cut(bars_df, keys, grid, history)
    combined_df = blocks.rows.unionByName(
        _get_last_bars_before_blocks(with_buckets(bars_df, grid), blocks, policy)
    )
    # An explicit partition count stops AQE from coalescing partitions that are small only until they are filled.
    return blocks.with_rows(combined_df).shuffled(
        max(num_partitions or 0, get_shuffle_partitions(bars_df.sparkSession))
    )


def _get_last_bars_before_blocks(
    bars_df: DataFrame, blocks: Blocks, policy: FillPolicy
) -> DataFrame:
    """For each block within fill range, return the series' last bar before the block's history."""
    block_size = compute_block_size(blocks.history)
    bar_struct = struct(*(name for name in bars_df.columns if name not in blocks.keys))
    last_replica_block = floor_div(col(BUCKET) + blocks.history, block_size).alias(
        "block"
    )
    last_bars_df = bars_df.groupBy(last_replica_block, *blocks.keys).agg(
        max_by(bar_struct, BUCKET).alias("bar")
    )
    last_fill_block = floor_div(
        policy.last_bucket(blocks.grid, col("bar")[BUCKET]) + blocks.history, block_size
    )
    next_nonempty_block = lead("block").over(
        Window.partitionBy(*blocks.keys).orderBy("block")
    )
    source_df = last_bars_df.withColumn(
        "last_block", least(next_nonempty_block, last_fill_block)
    ).filter("block < last_block")
    replicated_df = replicate_to_blocks(
        source_df, col("block") + 1, col("last_block"), block_size
    )
    return replicated_df.select(*blocks.identity, BLOCK_END, "bar.*")

"""The main pipeline: aggregate points into gap-filled bars with rolling indicators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame

from tickframe.columns import SERIES_KEYS
from tickframe.functions.times import SECOND, Grid
from tickframe.operators.bars import (
    bars,
    aggregate_bars_in_blocks,
    get_max_points_per_block,
)
from tickframe.operators.blocks import Blocks
from tickframe.operators.gap_fill import FillPolicy, partition_for_gap_fill, fill_blocks
from tickframe.operators.indicators import DEFAULT_INDICATORS
from tickframe.operators.rolling import (
    ROLLING_GROWTH,
    RollingMetric,
    apply_rolling_to_blocks,
)

NON_METRIC_COLUMNS = ("window_start", "window_end", "has_gap_fill", "is_all_gap_fill")

# Allow for roughly one filled bar per real bar.
FILLED_GROWTH = 2 * ROLLING_GROWTH

# Sorting this many points takes a few hundred megabytes of task memory.
CROWDED_BLOCK_POINTS = 4_000_000


@dataclass(frozen=True)
class MetricSettings:
    """Metric configuration shared by batch and streaming jobs.

    ``fill=None`` disables gap filling. ``aggregates`` are custom aggregates added to each bar.
    """

    bar_length: timedelta = SECOND
    lookback: timedelta = 300 * SECOND
    fill: FillPolicy | None = FillPolicy(limit=60 * SECOND)
    indicators: Sequence[RollingMetric] = DEFAULT_INDICATORS
    aggregates: Mapping[str, Column] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.grid.steps(self.lookback, "lookback")

    @property
    def grid(self) -> Grid:
        return Grid(self.bar_length)

    @property
    def steps(self) -> int:
        return self.lookback // self.bar_length

    @property
    def reach(self) -> int:
        """The maximum number of buckets by which a point can precede a bar and still affect it, including via fills."""
        return self.steps - 1 + (self.fill.reach(self.grid) if self.fill else 0)


def compute_metrics(
    points_df: DataFrame,
    settings: MetricSettings = MetricSettings(),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Compute bar metrics and rolling indicators, with one row per series and real or filled bar.

    Uses two shuffles: one to aggregate points into bars and one to partition the bars into time blocks.
    """
    return apply_rolling_to_blocks(
        build_filled_bars(points_df, settings, keys),
        settings.steps,
        settings.indicators,
    ).stitch()


def compute_metrics_in_blocks(
    points_df: DataFrame,
    settings: MetricSettings = MetricSettings(),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Compute the same rows as ``compute_metrics`` with a single shuffle. Gap filling needs a limit, not a stop time.

    Runs a job to count the points per block first, and falls back to two shuffles if a block is too large for a task.
    """
    grid, history = settings.grid, settings.reach
    if get_max_points_per_block(points_df, keys, grid, history) > CROWDED_BLOCK_POINTS:
        return compute_metrics(points_df, settings, keys)
    blocks = aggregate_bars_in_blocks(
        points_df, keys, grid, history, settings.aggregates, FILLED_GROWTH
    )
    if settings.fill:
        blocks = fill_blocks(
            blocks, settings.fill, settings.steps - 1, settings.aggregates
        )
    return apply_rolling_to_blocks(blocks, settings.steps, settings.indicators).stitch()


def build_filled_bars(
    points_df: DataFrame, settings: MetricSettings, keys: Sequence[str] = SERIES_KEYS
) -> Blocks:
    """Build real and filled bars, partitioned into blocks with enough history for a rolling frame."""
    bars_df = bars(points_df, settings.bar_length, keys, settings.aggregates)
    history = settings.steps - 1
    if settings.fill is None:
        return Blocks.cut(bars_df, keys, settings.grid, history).sized(ROLLING_GROWTH)
    unfilled_blocks = partition_for_gap_fill(
        bars_df, keys, settings.grid, settings.fill, history, FILLED_GROWTH
    )
    return fill_blocks(unfilled_blocks, settings.fill, history, settings.aggregates)


def build_filled_blocks(blocks: Blocks, settings: MetricSettings) -> Blocks:
    """Like ``build_filled_bars``, for blocks of unfilled bars with at least ``settings.reach`` buckets of history."""
    if settings.fill is None:
        return blocks.sized(ROLLING_GROWTH)
    history = blocks.history_after(settings.fill.reach(blocks.grid))
    return fill_blocks(
        blocks.sized(FILLED_GROWTH), settings.fill, history, settings.aggregates
    )


def compute_metrics_from_blocks(blocks: Blocks, settings: MetricSettings) -> Blocks:
    """Like ``compute_metrics``, for blocks of unfilled bars with at least ``settings.reach`` buckets of history."""
    return apply_rolling_to_blocks(
        build_filled_blocks(blocks, settings), settings.steps, settings.indicators
    )


def metric_columns(metrics: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> list[str]:
    """Return the column names of a bar table, excluding keys, window bounds and gap-fill flags."""
    return [
        name for name in metrics.columns if name not in (*keys, *NON_METRIC_COLUMNS)
    ]

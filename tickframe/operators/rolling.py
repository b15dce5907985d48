"""Rolling metrics over a time frame, at a cost per bar that does not depend on the lookback.

A bar's frame covers the last ``steps`` buckets of its series, including its own: a time range, not a row count.
Spark re-aggregates a sliding window frame for every row, which is slow for hundreds of steps, and differences
of running totals lose precision after one outlier. Instead, time is split into tiles of ``steps`` buckets::

    previous tile     current tile
    . . . . o o o o | n n n X . . . .        the frame of X: an older part (o) and a newer part (n, X)

The newer part is a running aggregate forwards through the current tile, and the older part a running aggregate
backwards through a replica of the previous tile. Spark computes both incrementally, and values outside the
frame never affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    first,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
)

from tickframe.columns import SERIES_KEYS
from tickframe.functions.numbers import floor_div
from tickframe.functions.projections import alias_columns
from tickframe.functions.times import Grid
from tickframe.operators.blocks import BLOCK_END, BLOCK_START, BUCKET, Blocks

TILE = "tile"
IS_REPLICA = "is_copy"
WINDOW_PASSES = ("positional", "derived", "newer", "stretch", "carried", "older")

# Minimum weight within a segment of a decaying sum. Its square times a value must not underflow a double.
MIN_WEIGHT = 1e-120

# A rolling task holds every bar twice, in each of several sorts.
ROLLING_GROWTH = 4

Aggregate = Callable[[Column], Column]
RunningAggregate = Callable[[Aggregate, Column], Column]


def _cumulative_window(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)


class Frame:
    """Expression builder for rolling metrics over the current bar's frame.

    Each method returns an ordinary Column and registers the underlying window expression in ``passes``, so that
    all metrics share the same sorts. The results of the positional methods (``following``, ``anchor``,
    ``position``) may be passed to the aggregate methods.
    """

    def __init__(self, partition_keys: Sequence[str], steps: int) -> None:
        self.steps = steps
        self._is_copy = col(IS_REPLICA)
        self._is_own = ~col(IS_REPLICA)
        self._tile_keys = (*partition_keys, TILE)
        tile_window = Window.partitionBy(*self._tile_keys)
        self._forwards = tile_window.orderBy(BUCKET)
        self._whole_tile = self._forwards.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        self._newer_part = _cumulative_window(self._forwards, 0)
        reverse_window = tile_window.orderBy(
            pmod(BUCKET, lit(steps)).desc(), IS_REPLICA
        )
        self._older_part = _cumulative_window(reverse_window, 0)
        self._shared: dict[Callable, Column] = {}
        self.passes: dict[str, dict[str, Column]] = {name: {} for name in WINDOW_PASSES}

    def shared(self, build: Callable[[Frame], Column]) -> Column:
        """Return ``build(self)``, memoized so that all metrics reuse the same expression."""
        if build not in self._shared:
            self._shared[build] = build(self)
        return self._shared[build]

    def previous(self, value: Column) -> Column:
        """Return ``value`` at the previous bar, or null if the frame has no other bar."""
        in_frame = lag(BUCKET).over(self._forwards) > col(BUCKET) - self.steps
        return self._request(
            "positional", when(in_frame, lag(value).over(self._forwards))
        )

    def following(self, value: Column) -> Column:
        """Return ``value`` at the next bar. Intended for ``sum_of_steps``, which keeps it inside the frame."""
        return self._request("positional", lead(value).over(self._forwards))

    def anchor(self, value: Column) -> Column:
        """Return ``value`` at a fixed bar in the frame, a safe baseline for differences. It must not be null."""
        current_tile_value = when(self._is_own, value)
        return self._request(
            "positional",
            first(current_tile_value, ignorenulls=True).over(self._whole_tile),
        )

    def position(self) -> Column:
        """Return the bar's row offset from the anchor within its series."""
        replica_count = count_if(self._is_copy).over(self._whole_tile)
        return self._request(
            "positional", row_number().over(self._forwards) - replica_count - 1
        )

    def sum(self, value: Column) -> Column:
        """Sum ``value`` over the frame, ignoring nulls. Return 0 if there are no values."""
        older, newer = self._parts(F.sum, value)
        return coalesce(older, lit(0)) + coalesce(newer, lit(0))

    def sum_of_steps(self, value: Column) -> Column:
        """Sum ``value`` over the steps from each bar to the next, excluding the frame's newest bar."""
        preceding_window = _cumulative_window(self._forwards, -1)
        newer = self._request(
            "newer", F.sum(when(self._is_own, value)).over(preceding_window)
        )
        older = self.older(lambda running_agg: running_agg(F.sum, value))
        return coalesce(older, lit(0)) + coalesce(newer, lit(0))

    def count(self, value: Column | None = None) -> Column:
        """Count the bars in the frame, or only those with a non-null ``value`` if one is given."""
        older, newer = self._parts(F.count, lit(1) if value is None else value)
        return older + newer

    def mean(self, value: Column) -> Column:
        return try_divide(self.sum(value), self.count(value))

    def decaying_mean(self, value: Column, decay: float) -> Column:
        """Return the exponentially weighted mean of ``value``, which must not be null.

        Each bar has ``decay`` times the weight of the next. To avoid underflow over a long frame, the weights are
        reset for each segment of bars. A bar's sum is the running sum of its segment plus the scaled sum of the
        previous segment. Older bars have weights below ``MIN_WEIGHT``, which is negligible at double precision.
        """
        max_length = (
            self.steps
            if decay**self.steps > MIN_WEIGHT
            else decay and math.log(MIN_WEIGHT, decay)
        )
        length = max(int(max_length), 1)
        position = self.shared(Frame.position)
        segment = self._request("derived", floor_div(position, length))
        age = length - 1 - pmod(position, length)
        # If a tile is a single segment, omitting the segment from the partition keys saves a sort.
        segment_keys = [segment] if length < self.steps else []
        segment_window = Window.partitionBy(*self._tile_keys, *segment_keys).orderBy(
            BUCKET
        )
        tile_window = Window.partitionBy(*self._tile_keys).orderBy(segment, BUCKET)

        def sum_with_decay(term: Column) -> Column:
            segment_sum = self._request(
                "stretch",
                F.sum(when(self._is_own, term)).over(
                    _cumulative_window(segment_window, 0)
                ),
            )
            previous_sums = [
                self.older(
                    lambda running_agg: running_agg(F.sum, when(segment == -1, term))
                ),
                lit(0.0),
            ]
            if segment_keys:
                last_segment_total = last(
                    when(self._is_own & (age == 0), segment_sum), ignorenulls=True
                )
                previous_sums.insert(
                    0,
                    self._request(
                        "carried",
                        last_segment_total.over(_cumulative_window(tile_window, -1)),
                    ),
                )
            return segment_sum + decay**length * coalesce(*previous_sums)

        weight = self._request("derived", F.pow(lit(decay), age))
        return sum_with_decay(weight * value) / sum_with_decay(weight)

    def min(self, value: Column) -> Column:
        return least(*self._parts(F.min, value))

    def max(self, value: Column) -> Column:
        return greatest(*self._parts(F.max, value))

    def newer(self, build: Callable[[RunningAggregate], Column]) -> Column:
        """Aggregate the newer part. ``running_agg(aggregate, value)`` runs forwards in time and may be nested."""

        def running_agg(aggregate: Aggregate, value: Column) -> Column:
            return aggregate(when(self._is_own, value)).over(self._newer_part)

        return self._request("newer", build(running_agg))

    def older(self, build: Callable[[RunningAggregate], Column]) -> Column:
        """Aggregate the older part, which may be empty. Here ``running_agg`` runs backwards in time."""

        def running_agg(aggregate: Aggregate, value: Column) -> Column:
            return aggregate(when(self._is_copy, value)).over(self._older_part)

        return self._request("older", build(running_agg))

    def fold(self, value: Column, reducer: Callable[[Column], Column]) -> Column:
        """Apply ``reducer`` to an array of the frame's values, oldest first. This costs O(``steps``) per bar."""
        values = collect_list(value).over(
            self._forwards.rangeBetween(1 - self.steps, 0)
        )
        return self._request(
            "newer", when(self._is_own, reducer(self._request("positional", values)))
        )

    def _parts(self, aggregate: Aggregate, value: Column) -> tuple[Column, Column]:
        def aggregate_part(running_agg: RunningAggregate) -> Column:
            return running_agg(aggregate, value)

        return self.older(aggregate_part), self.newer(aggregate_part)

    def _request(self, pass_name: str, column: Column) -> Column:
        name = f"{pass_name}_{len(self.passes[pass_name])}"
        self.passes[pass_name][name] = column
        return col(name)


RollingMetric = Callable[[Frame], Mapping[str, Column]]


def with_rolling_metrics(
    bars: DataFrame,
    bar_length: timedelta,
    lookback: timedelta,
    metrics: Sequence[RollingMetric],
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add the columns of ``metrics`` to every bar. A metric is any function from a Frame to named Columns."""
    grid = Grid(bar_length)
    steps = grid.steps(lookback, "lookback")
    return apply_rolling_to_blocks(
        Blocks.cut(bars, keys, grid, steps - 1).sized(ROLLING_GROWTH), steps, metrics
    ).stitch()


def apply_rolling_to_blocks(
    blocks: Blocks, steps: int, metrics: Sequence[RollingMetric]
) -> Blocks:
    """Like ``with_rolling_metrics``, for bars that are already partitioned into blocks."""
    cache_key = (blocks.identity, steps, *map(id, metrics))
    if cache_key not in blocks.memo:
        frame = Frame(blocks.identity, steps)
        metric_columns = {
            name: column for metric in metrics for name, column in metric(frame).items()
        }
        # Keep references to the metrics so that the ids in the cache key cannot be reused.
        blocks.memo[cache_key] = frame, metric_columns, tuple(metrics)
    frame, metric_columns, _ = blocks.memo[cache_key]
    first_bucket = col(BLOCK_START) - blocks.history_after(steps - 1)
    rows = (
        blocks.rows.withColumn(IS_REPLICA, explode(array(lit(False), lit(True))))
        .withColumn(TILE, floor_div(col(BUCKET), steps) + col(IS_REPLICA).cast("int"))
        .filter(
            col(TILE).between(
                floor_div(first_bucket, steps), floor_div(col(BLOCK_END) - 1, steps)
            )
        )
    )
    for columns in filter(None, frame.passes.values()):
        rows = rows.withColumns(columns)
    output_rows = rows.filter(~col(IS_REPLICA) & (col(BUCKET) >= first_bucket))
    passthrough_columns = [
        name for name in blocks.rows.columns if name not in metric_columns
    ]
    return blocks.with_rows(
        output_rows.select(*passthrough_columns, *alias_columns(metric_columns)),
        used=steps - 1,
    )

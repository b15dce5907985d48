"""Split long series into overlapping time blocks so that order-dependent operations can run in parallel.

A window partitioned by series would send the longest series to a single task. All operators here have a bounded
lookback, so a series can instead be split into blocks of time buckets, each with a copy of the preceding rows
as history. A block contains at most one row per bucket, which bounds its size regardless of skew.

Operators take and return ``Blocks``, each consuming part of the replicated history. A pipeline such as gap fill,
then indicators, then sequences therefore needs only one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from tickframe.functions.numbers import floor_div
from tickframe.functions.times import Grid, last_millisecond
from tickframe.session import estimate_partitions, spread

BUCKET = "bucket"
BLOCK_START = "block_start"
BLOCK_END = "block_end"
SLICE = "time_slice"

MIN_BLOCK_BUCKETS = 2048
BLOCK_TO_HISTORY_RATIO = 8
SPANS_PER_STEP = 4
BARS_PER_SLICE = 1_500_000


def compute_block_size(history: int) -> int:
    """Return the buckets per block, sized so that replicated history adds at most 1/8 to the shuffle volume."""
    return max(MIN_BLOCK_BUCKETS, BLOCK_TO_HISTORY_RATIO * history)


def compute_slice_size(num_steps: int, num_series: int = 1) -> int:
    """Return the buckets per time slice, sized to limit replication but capped so its sequences fit in one task."""
    return max(
        1,
        min(
            SPANS_PER_STEP * num_steps,
            BARS_PER_SLICE // (num_steps * max(num_series, 1)),
        ),
    )


def estimate_series_count(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the approximate number of distinct series in ``df``."""
    return df.agg(approx_count_distinct(xxhash64(*keys))).first()[0]


def with_buckets(bars: DataFrame, grid: Grid) -> DataFrame:
    """Replace each bar's window bounds with its bucket number."""
    return bars.withColumn(BUCKET, grid.bucket("window_start")).drop(
        "window_start", "window_end"
    )


def replicate_to_blocks(
    df: DataFrame, first_block: Column, last_block: Column, block_size: int
) -> DataFrame:
    """Replicate each row to every block from ``first_block`` to ``last_block``, inclusive."""
    replicated_df = df.withColumn(
        BLOCK_START,
        explode(
            sequence(first_block * block_size, last_block * block_size, lit(block_size))
        ),
    )
    return replicated_df.withColumn(BLOCK_END, col(BLOCK_START) + block_size)


@dataclass(frozen=True)
class Blocks:
    """Bars split into overlapping time blocks.

    A block owns the buckets ``[block_start, block_end)`` of one series, and also contains all of the
    series' rows in the preceding ``history`` buckets.

    Derived blocks share the ``memo`` cache, so a stream builds its expressions once rather than per micro-batch.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    grid: Grid
    history: int
    memo: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def cut(
        cls, bars: DataFrame, keys: Sequence[str], grid: Grid, history: int
    ) -> Blocks:
        """Split bars into blocks. Rows must be unique on ``keys`` and ``window_start``."""
        block_size = compute_block_size(history)
        bucket = col(BUCKET)
        first_block = floor_div(bucket, block_size)
        last_block = floor_div(bucket + history, block_size)
        return cls(
            replicate_to_blocks(
                with_buckets(bars, grid), first_block, last_block, block_size
            ),
            tuple(keys),
            grid,
            history,
        )

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that uniquely identify a block."""
        return (*self.keys, BLOCK_START)

    @property
    def in_time_order(self) -> WindowSpec:
        return Window.partitionBy(*self.identity).orderBy(BUCKET)

    def history_after(self, used: int) -> int:
        if used > self.history:
            raise ValueError(
                f"the blocks hold {self.history} buckets of history, but {used} are needed"
            )
        return self.history - used

    def with_rows(self, rows: DataFrame, used: int = 0) -> Blocks:
        """Return a copy with new ``rows`` and the history reduced by a lookback of ``used`` buckets."""
        return replace(self, rows=rows, history=self.history_after(used))

    def shuffled(self, num_partitions: int | None = None) -> Blocks:
        """Repartition by block. Call this before an operation that increases the row count."""
        return self.with_rows(spread(self.rows, num_partitions, *self.identity))

    def sized(self, growth_factor: int = 1) -> Blocks:
        """Repartition by block, estimating the partition count from the input size."""
        return self.shuffled(estimate_partitions(self.rows, growth_factor))

    def divided(self, period_col: str, length: timedelta) -> Blocks:
        """Split blocks at multiples of ``length``. The new leading key ``period_col`` is the period a bucket ends in."""
        period_grid = Grid(length)
        bucket = col(BUCKET)
        period = col(period_col)
        first_bucket = greatest(bucket, BLOCK_START)
        last_bucket = least(bucket + self.history, col(BLOCK_END) - 1)
        period_range = (
            period_grid.bucket(last_millisecond(self.grid.start(endpoint + 1)))
            for endpoint in (first_bucket, last_bucket)
        )
        bounds = {
            BLOCK_START: greatest(
                BLOCK_START, self.grid.bucket(period_grid.start(period))
            ),
            BLOCK_END: least(
                BLOCK_END, self.grid.bucket(period_grid.start(period + 1))
            ),
        }
        rows = self.rows.withColumn(
            period_col,
            explode(when(first_bucket <= last_bucket, sequence(*period_range))),
        ).withColumns(bounds)
        return replace(self, rows=rows, keys=(period_col, *self.keys))

    def in_time_slices(self, num_series: int, growth_factor: int = 1) -> Blocks:
        """Co-locate all series in short time slices by repartitioning on the new leading key ``time_slice``.

        Spans that look back over the history can then be built and grouped within a partition. Each bar is shuffled
        little more than once on average, instead of once for every span that contains it.
        """
        num_steps = self.history + 1
        sliced = self.divided(
            SLICE, compute_slice_size(num_steps, num_series) * self.grid.length
        )
        return sliced.with_rows(
            spread(
                sliced.rows,
                estimate_partitions(self.rows, growth_factor * num_steps),
                SLICE,
            )
        )

    def stitch(self) -> DataFrame:
        """Drop the replicated history rows and restore the window bounds."""
        bucket = col(BUCKET)
        value_cols = [
            name
            for name in self.rows.columns
            if name not in (*self.identity, BLOCK_END, BUCKET)
        ]
        return self.rows.filter(bucket >= col(BLOCK_START)).select(
            *self.keys,
            self.grid.start(bucket).alias("window_start"),
            self.grid.start(bucket + 1).alias("window_end"),
            *value_cols,
        )

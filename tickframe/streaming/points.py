"""Streaming operators on typed point records."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tickframe.columns import SERIES_KEYS
from tickframe.functions.times import Grid
from tickframe.operators.bars import bars
from tickframe.operators.composite import build_composite_bars
from tickframe.operators.points import (
    InvalidPointError,
    filter_invalid_records,
    to_numeric_points,
    filter_valid_records,
)
from tickframe.operators.rolling import RollingMetric, apply_rolling_to_blocks
from tickframe.operators.snapshots import build_snapshots
from tickframe.sources.schemas import POINT_RECORDS
from tickframe.streaming.clock import CLOSES_AT, with_window_watermark
from tickframe.streaming.history import build_closed_blocks, make_compute_sink
from tickframe.streaming.run import Sink, StreamJob, StreamRun
from tickframe.streaming.sinks import FolderSink

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Quarantine(FolderSink):
    """Sink that stores each invalid point record in full, with the first validation rule it failed."""

    schema: str = f"{POINT_RECORDS}, reason string"

    def counts(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).groupBy("reason").count()


@dataclass(frozen=True)
class PointFeed:
    """A stream of point records, which have no publish time, with options for handling invalid records.

    Invalid records are written to ``quarantine`` if it is set, and dropped otherwise. With ``strict`` they also fail
    the job before any other output of their micro-batch is written.
    """

    records: DataFrame
    quarantine: Sink | None = None
    strict: bool = False

    def points(self, length: timedelta, run: StreamRun) -> DataFrame:
        """Return the valid records as watermarked numeric points."""
        return with_window_watermark(to_numeric_points(self.records), length, run)

    def start(self, results_df: DataFrame, sink: Sink, run: StreamRun) -> StreamJob:
        """Start a job on a stream derived from this feed. Invalid records are unioned in to share its checkpoint."""
        if self.quarantine is None and not self.strict:
            return run.start(results_df, sink)

        def route_batch(batch_df: DataFrame, batch_id: int) -> None:
            invalid_df = batch_df.filter("invalid IS NOT NULL").select("invalid.*")
            if reason_counts := dict(invalid_df.groupBy("reason").count().collect()):
                logger.warning(
                    "%s: batch %d had invalid records: %s",
                    run.checkpoint,
                    batch_id,
                    reason_counts,
                )
                if self.quarantine:
                    self.quarantine(invalid_df, batch_id)
                if self.strict:
                    raise InvalidPointError(f"invalid records: {reason_counts}")
            if not (
                valid_df := batch_df.filter("invalid IS NULL").drop("invalid")
            ).isEmpty():
                sink(valid_df, batch_id)

        invalid_struct_df = filter_invalid_records(self.records).select(
            struct("*").alias("invalid")
        )
        return run.start(
            results_df.unionByName(invalid_struct_df, allowMissingColumns=True),
            route_batch,
        )


def start_validation(feed: PointFeed, sink: Sink, run: StreamRun) -> StreamJob:
    """Write valid records to ``sink`` unchanged as they arrive."""
    return feed.start(filter_valid_records(feed.records), sink, run)


def start_snapshots(
    feed: PointFeed,
    bar_length: timedelta,
    group_keys: Sequence[str],
    members: Sequence[str],
    sink: Sink,
    run: StreamRun,
) -> StreamJob:
    """Stream bar snapshots. All series close a window in the same micro-batch, so each snapshot is complete."""
    closed_bars = bars(
        feed.points(bar_length, run), bar_length, [*SERIES_KEYS, CLOSES_AT]
    ).drop(CLOSES_AT)
    return feed.start(
        closed_bars,
        lambda batch_df, batch_id: sink(
            build_snapshots(batch_df, group_keys, members), batch_id
        ),
        run,
    )


def start_composite_metrics(
    feed: PointFeed,
    properties: Sequence[str],
    bar_length: timedelta,
    lookback: timedelta,
    metrics: Sequence[RollingMetric],
    sink: Sink,
    run: StreamRun,
) -> StreamJob:
    """Stream rolling metrics over multiple properties of each instrument, such as VWAP. Each row is emitted once."""
    grid = Grid(bar_length)
    lookback_steps = grid.steps(lookback, "lookback")
    composite_bars = build_composite_bars(
        feed.points(bar_length, run), bar_length, properties, ["major_key", CLOSES_AT]
    )
    blocks = build_closed_blocks(
        composite_bars, ["major_key"], grid, lookback_steps - 1, run
    )
    rolling_sink = make_compute_sink(
        blocks,
        lambda batch_blocks: apply_rolling_to_blocks(
            batch_blocks, lookback_steps, metrics
        ).stitch(),
        sink,
    )
    return feed.start(blocks.rows, rolling_sink, run)

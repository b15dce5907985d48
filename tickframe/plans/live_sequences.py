"""Streaming job that builds per-symbol metric sequences and one market-wide snapshot per span from ticks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tickframe.columns import SPAN_COLUMNS, SYMBOL_KEYS
from tickframe.operators.bars import bars
from tickframe.operators.blocks import SLICE, estimate_series_count
from tickframe.operators.metrics import (
    MetricSettings,
    metric_columns,
    compute_metrics_from_blocks,
)
from tickframe.operators.sequences import blocks_to_sequences
from tickframe.operators.snapshots import build_snapshots
from tickframe.session import cached
from tickframe.streaming.history import build_closed_blocks
from tickframe.streaming.run import Sink, StreamJob, StreamRun
from tickframe.streaming.ticks import OPEN_WINDOW_KEYS, TickFeed

# Gap filling multiplies the bar count, and each task holds the bars both as sequences and as snapshots.
SNAPSHOT_GROWTH = 4


def start_live_sequences(
    feed: TickFeed,
    sequence_sink: Sink,
    snapshot_sink: Sink,
    run: StreamRun,
    span: timedelta,
    settings: MetricSettings = MetricSettings(),
    partial: bool = False,
    overlapping: bool = True,
) -> StreamJob:
    """For each closed span, publish per-symbol sequences with all bar metrics and a snapshot row combining them.

    A span closes for all symbols in the same micro-batch, so each snapshot is complete and emitted once. By default,
    spans slide by one bar and a sequence requires a bar at every time step. Set ``overlapping=False`` for tumbling
    spans, or ``partial=True`` to allow incomplete sequences.
    """
    span_steps = settings.grid.steps(span, "span length")
    bars_df = bars(
        feed.ticks(settings.bar_length, run),
        settings.bar_length,
        OPEN_WINDOW_KEYS,
        settings.aggregates,
    )
    blocks = build_closed_blocks(
        bars_df, SYMBOL_KEYS, settings.grid, settings.reach + span_steps - 1, run
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        metric_blocks = compute_metrics_from_blocks(
            blocks.with_rows(batch_df), settings
        )
        metric_names = metric_columns(metric_blocks.stitch(), SYMBOL_KEYS)
        sliced_blocks = metric_blocks.in_time_slices(
            estimate_series_count(batch_df, SYMBOL_KEYS), SNAPSHOT_GROWTH
        )
        with cached(sliced_blocks.rows):
            sequences_df = blocks_to_sequences(
                sliced_blocks, span_steps, metric_names, partial, overlapping
            )
            sequence_sink(sequences_df.drop(SLICE), batch_id)
            snapshot_sink(
                build_snapshots(
                    sequences_df, [SLICE, *SPAN_COLUMNS], [*SYMBOL_KEYS, "bars"]
                ).drop(SLICE),
                batch_id,
            )

    return run.start(blocks.rows, write_batch)

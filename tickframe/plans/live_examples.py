"""Streaming job that builds a metrics table and model examples from typed points."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tickframe.columns import SERIES_KEYS
from tickframe.operators.bars import bars
from tickframe.operators.blocks import SLICE, estimate_series_count
from tickframe.operators.features import (
    EXAMPLE_SCHEMA,
    SPAN_MS_COLUMNS,
    build_series_features,
    with_span_millis,
)
from tickframe.operators.metrics import (
    MetricSettings,
    metric_columns,
    compute_metrics_from_blocks,
)
from tickframe.operators.sequences import blocks_to_full_sequences
from tickframe.session import cached, run_concurrently
from tickframe.sources.examples import encode_example_messages
from tickframe.sources.metric_tables import NestedTable
from tickframe.streaming.clock import CLOSES_AT
from tickframe.streaming.history import build_closed_blocks
from tickframe.streaming.points import PointFeed
from tickframe.streaming.run import Sink, StreamJob, StreamRun
from tickframe.streaming.sinks import FolderSink

# Gap fills and feature names make each time step of an example several times larger than its source bar.
EXAMPLE_GROWTH = 3


def span_files(path: str) -> FolderSink:
    """Return a Parquet sink for ``start_live_examples`` that partitions examples by span start and end."""
    return FolderSink(path, EXAMPLE_SCHEMA, SPAN_MS_COLUMNS, grouped=True)


def start_live_examples(
    feed: PointFeed,
    settings: MetricSettings,
    span: timedelta,
    run: StreamRun,
    table: NestedTable | None = None,
    files: Sink | None = None,
    messages: Sink | None = None,
    series_per_message: int | None = None,
) -> StreamJob:
    """Compute metrics and examples once and write them to up to three sinks, skipping any that are None.

    ``table`` receives nested bars, ``files`` receives example rows, and ``messages`` receives one JSON message per
    example. An example includes every series with a bar at each time step of its span. It is split across messages
    only if ``series_per_message`` is set.
    """
    if table is None and files is None and messages is None:
        raise ValueError("switch on at least one output")
    span_steps = settings.grid.steps(span, "span length")
    points_df = feed.points(settings.bar_length, run)
    bars_df = bars(
        points_df, settings.bar_length, [*SERIES_KEYS, CLOSES_AT], settings.aggregates
    )
    blocks = build_closed_blocks(
        bars_df, SERIES_KEYS, settings.grid, settings.reach + span_steps - 1, run
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        metric_blocks = compute_metrics_from_blocks(
            blocks.with_rows(batch_df), settings
        )
        sliced_blocks = metric_blocks.in_time_slices(
            estimate_series_count(batch_df, SERIES_KEYS), EXAMPLE_GROWTH
        )
        with cached(sliced_blocks.rows):
            new_bars_df = sliced_blocks.stitch().drop(SLICE)
            metric_names = metric_columns(new_bars_df)
            sequences_df = with_span_millis(
                blocks_to_full_sequences(sliced_blocks, span_steps, metric_names)
            )
            span_features_df = build_series_features(
                sequences_df.sortWithinPartitions(*SPAN_MS_COLUMNS, *SERIES_KEYS),
                metric_names,
            )
            slice_features_df = build_series_features(
                sequences_df, metric_names, keep=[SLICE]
            )
            sink_writers = (
                (
                    table,
                    lambda: table.append_batch(new_bars_df, batch_id, clustered=True),
                ),
                (files, lambda: files(span_features_df, batch_id)),
                (
                    messages,
                    lambda: messages(
                        encode_example_messages(
                            slice_features_df, series_per_message, [SLICE]
                        ),
                        batch_id,
                    ),
                ),
            )
            run_concurrently(
                batch_df.sparkSession,
                *(write for sink, write in sink_writers if sink is not None),
            )

    return feed.start(blocks.rows, write_batch, run)

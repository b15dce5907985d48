"""Streaming job that computes and publishes metrics from ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickframe.columns import SYMBOL_KEYS
from tickframe.operators.bars import bars
from tickframe.operators.blocks import Blocks
from tickframe.operators.metrics import MetricSettings, compute_metrics_from_blocks
from tickframe.sources.documents import metric_messages
from tickframe.streaming.history import build_closed_blocks, start_blocks
from tickframe.streaming.run import Sink, StreamJob, StreamRun
from tickframe.streaming.ticks import OPEN_WINDOW_KEYS, TickFeed


def start_live_metrics(
    feed: TickFeed,
    sink: Sink,
    run: StreamRun,
    settings: MetricSettings = MetricSettings(),
) -> StreamJob:
    """Publish one JSON message per symbol and closed bar, observed or gap-filled, with all its indicators.

    Invalid and late messages are dropped. Gap fills for idle symbols are published as time advances.
    """
    bars_df = bars(
        feed.ticks(settings.bar_length, run),
        settings.bar_length,
        OPEN_WINDOW_KEYS,
        settings.aggregates,
    )

    def build_messages(closed_blocks: Blocks) -> DataFrame:
        return metric_messages(
            compute_metrics_from_blocks(closed_blocks, settings).stitch()
        )

    return start_blocks(
        build_closed_blocks(bars_df, SYMBOL_KEYS, settings.grid, settings.reach, run),
        build_messages,
        sink,
        run,
    )

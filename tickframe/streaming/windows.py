"""Build model input windows from a stream of metric messages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickframe.columns import RSI, SYMBOL_KEYS
from tickframe.functions.times import Grid
from tickframe.model.windows import (
    WindowSettings,
    filter_extreme_rsi_rows,
    blocks_to_runs,
    filter_unambiguous_steps,
    runs_to_windows,
)
from tickframe.operators.points import filter_series
from tickframe.sources.messages import METRIC_PAYLOAD_SCHEMA, PayloadSchema, decode
from tickframe.streaming.clock import CLOSES_AT, LatenessPolicy
from tickframe.streaming.history import build_closed_blocks, start_blocks
from tickframe.streaming.run import Sink, StreamJob, StreamRun


@dataclass(frozen=True)
class MetricFeed:
    """A stream of metric messages, optionally filtered to ``symbols``."""

    messages: DataFrame
    symbols: Sequence[str] | None = None
    body: PayloadSchema = METRIC_PAYLOAD_SCHEMA
    lateness: LatenessPolicy = LatenessPolicy()


def start_on_runs(
    feed: MetricFeed,
    settings: WindowSettings,
    compute: Callable[[DataFrame], DataFrame],
    sink: Sink,
    run: StreamRun,
) -> StreamJob:
    """Apply ``compute`` to the runs of consecutive steps in each micro-batch.

    Each window is included once, in the micro-batch where its last step closes.
    """
    decoded_df = decode(feed.messages, feed.body.only([RSI, *settings.features]))
    records = filter_series(
        feed.lateness.on_time(decoded_df, settings.step, run), "symbol", feed.symbols
    )
    steps = filter_unambiguous_steps(
        filter_extreme_rsi_rows(records, settings),
        settings,
        [*SYMBOL_KEYS, CLOSES_AT],
        row_id="message_id",
    )
    blocks = build_closed_blocks(
        steps, SYMBOL_KEYS, Grid(settings.step), settings.length - 1, run
    )
    return start_blocks(
        blocks,
        lambda batch_blocks: compute(blocks_to_runs(batch_blocks, settings)),
        sink,
        run,
    )


def start_model_windows(
    feed: MetricFeed, settings: WindowSettings, sink: Sink, run: StreamRun
) -> StreamJob:
    """Emit every complete window, with one array per feature."""
    return start_on_runs(
        feed, settings, lambda runs: runs_to_windows(runs, settings), sink, run
    )

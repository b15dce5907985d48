"""Streaming operators on tick messages."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tickframe.columns import SYMBOL_KEYS
from tickframe.functions.numbers import floor_div
from tickframe.functions.times import EPOCH, MINUTE, Grid
from tickframe.operators.bars import bars, get_latest_points, aggregate_by_window
from tickframe.operators.blend import Baskets, compute_closes
from tickframe.operators.blocks import BLOCK_END, BUCKET
from tickframe.operators.gap_fill import (
    FillPolicy,
    partition_for_gap_fill,
    fill_blocks,
    generate_fill_points,
    drop_warmup_period,
)
from tickframe.sources.messages import PRICE_PAYLOAD_SCHEMA, PayloadSchema, decode_ticks
from tickframe.streaming.clock import (
    CLOSES_AT,
    LatenessPolicy,
    deduplicate_messages,
    with_window_watermark,
)
from tickframe.streaming.history import (
    FIRST_OPEN,
    build_closed_blocks,
    start_blocks,
    with_last_rows,
)
from tickframe.streaming.run import Sink, StreamJob, StreamRun

OPEN_WINDOW_KEYS = (*SYMBOL_KEYS, CLOSES_AT)


@dataclass(frozen=True)
class TickFeed:
    """A stream of tick messages, with its payload schema and lateness policy."""

    messages: DataFrame
    body: PayloadSchema = PRICE_PAYLOAD_SCHEMA
    lateness: LatenessPolicy = LatenessPolicy()

    def decoded(self) -> DataFrame:
        return decode_ticks(self.messages, self.body).drop("minor_key")

    def deliveries(self, length: timedelta, run: StreamRun) -> DataFrame:
        """Return valid, on-time ticks without deduplication, which is sufficient when only the latest price matters."""
        return self.lateness.on_time(self.decoded(), length, run).drop("publish_time")

    def ticks(self, length: timedelta, run: StreamRun) -> DataFrame:
        return deduplicate_messages(self.deliveries(length, run))


def build_closed_bars(
    feed: TickFeed, bar_length: timedelta, run: StreamRun
) -> DataFrame:
    """Return a stream of bars, each emitted once when its window closes."""
    return bars(feed.ticks(bar_length, run), bar_length, OPEN_WINDOW_KEYS).drop(
        CLOSES_AT
    )


def build_lateness_report(
    feed: TickFeed, run: StreamRun, period: timedelta = MINUTE
) -> DataFrame:
    """Return a stream of accepted and late tick counts per symbol and publish-time window."""
    ticks = deduplicate_messages(
        with_window_watermark(feed.decoded(), period, run, time="publish_time")
    )
    delays = ticks.select(
        *OPEN_WINDOW_KEYS,
        col("publish_time").alias("ts"),
        feed.lateness.is_late().alias("late"),
        floor_div(LatenessPolicy.delay_micros(), 1000).alias("delay_ms"),
    )
    aggregations = {
        "accepted_count": count_if(~col("late")),
        "late_count": count_if("late"),
        "max_delay_ms": F.max("delay_ms"),
    }
    return aggregate_by_window(delays, period, OPEN_WINDOW_KEYS, aggregations).drop(
        CLOSES_AT
    )


def start_gap_fill(
    feed: TickFeed,
    length: timedelta,
    fill: FillPolicy,
    sink: Sink,
    run: StreamRun,
    start: datetime | None = None,
) -> StreamJob:
    """Emit each tick immediately, and add a gap-fill row whenever a window closes with no ticks for a symbol.

    If ``start`` is set, output up to that time is dropped, but earlier ticks still provide fill values.
    """
    grid = Grid(length)
    deliveries = feed.deliveries(length, run)
    ticks = deduplicate_messages(deliveries).select(
        "symbol", "ts", "value", lit(False).alias("is_gap_fill")
    )
    latest_points = get_latest_points(
        deliveries.drop("message_id"), length, OPEN_WINDOW_KEYS
    ).drop("ts")
    if fill.until is None:
        blocks = build_closed_blocks(
            latest_points, SYMBOL_KEYS, grid, fill.reach(grid), run
        )
        closed_buckets, generate_fills = blocks.rows, lambda rows: generate_fill_points(
            blocks.with_rows(rows), fill
        )
    else:
        closed_buckets = with_last_rows(
            latest_points, SYMBOL_KEYS, grid, fill.until, run
        )
        generate_fills = partial(_fill_micro_batch_gaps, grid, fill, start)

    def add_fills(rows: DataFrame, batch_id: int) -> None:
        is_tick = col(BUCKET).isNull()
        filled_df = (
            rows.filter(is_tick)
            .select(*ticks.columns)
            .unionByName(generate_fills(rows.filter(~is_tick)))
        )
        sink(drop_warmup_period(filled_df, start) if start else filled_df, batch_id)

    return run.start(
        ticks.unionByName(closed_buckets, allowMissingColumns=True), add_fills
    )


def _fill_micro_batch_gaps(
    grid: Grid, fill: FillPolicy, start: datetime | None, rows: DataFrame
) -> DataFrame:
    """Apply batch gap filling up to the end of this micro-batch, skipping blocks before ``start``."""
    first_open = rows.agg(F.max(FIRST_OPEN)).first()[0] or 0
    batch_policy = replace(fill, until=EPOCH + first_open * grid.length)
    latest_points = rows.select(
        "symbol", grid.start(col(BUCKET)).alias("window_start"), "value"
    )
    blocks = partition_for_gap_fill(latest_points, SYMBOL_KEYS, grid, batch_policy)
    if start:
        blocks = blocks.with_rows(
            blocks.rows.filter(col(BLOCK_END) > grid.bucket_at(start))
        )
    return generate_fill_points(blocks, batch_policy)


def start_blended_index(
    feed: TickFeed,
    baskets: Baskets,
    length: timedelta,
    fill: FillPolicy,
    sink: Sink,
    run: StreamRun,
) -> StreamJob:
    """Stream weighted indices. All symbols close a window in the same micro-batch, so blending is stateless."""
    grid = Grid(length)
    prices = compute_closes(
        baskets.only_members(feed.deliveries(length, run)), length, OPEN_WINDOW_KEYS
    )
    blocks = build_closed_blocks(prices, SYMBOL_KEYS, grid, fill.reach(grid), run)
    return start_blocks(
        blocks,
        lambda batch_blocks: baskets.blend(
            fill_blocks(batch_blocks.sized(), fill).stitch()
        ),
        sink,
        run,
    )

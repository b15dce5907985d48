"""Sequences: a series' bars over a span of time, as one time-ordered array."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from tickframe.columns import SERIES_KEYS, SPAN_COLUMNS
from tickframe.functions.projections import evaluate_once
from tickframe.functions.times import Grid, to_micros, shift_timestamp
from tickframe.operators.blocks import BLOCK_END, BLOCK_START, BUCKET, Blocks


def build_tumbling_sequences(
    bars: DataFrame,
    span: timedelta,
    columns: Sequence[str],
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return one row per series and epoch-aligned span; ``bars`` holds ``window_start`` and ``columns``, oldest first."""
    spans = bars.withColumn("span_start", Grid(span).floor("window_start"))
    return _with_span_bounds(
        _collect_bars(spans, "span_start", columns, keys), span, keys
    )


def build_sliding_sequences(
    bars: DataFrame,
    span: timedelta,
    slide: timedelta,
    columns: Sequence[str],
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Like ``build_tumbling_sequences``, with a span starting every ``slide``. Partial spans are included.

    Each bar belongs to ``span / slide`` sequences, but only two copies are shuffled: bars are collected into
    segments two spans long, and the sequences that start in a segment's first half are then extracted from it.
    """
    slide_indices = sequence(
        lit(0), lit(Grid(slide).steps(span, "span") - 1).cast("bigint")
    )
    aligned_start = Grid(span).floor("window_start")
    replicated = bars.withColumn(
        "stretch", explode(array(aligned_start, shift_timestamp(aligned_start, -span)))
    )
    start_micros = unix_micros("stretch") + col("step") * to_micros(slide)
    spans = (
        _collect_bars(replicated, "stretch", columns, keys)
        .withColumn("step", explode(slide_indices))
        .withColumns(
            {
                "span_start": timestamp_micros(start_micros),
                "span_end": timestamp_micros(start_micros + to_micros(span)),
            }
        )
    )
    bars_in_span = F.filter(
        "bars",
        lambda bar: (bar["window_start"] >= col("span_start"))
        & (bar["window_start"] < col("span_end")),
    )
    return _with_span_bounds(
        spans.withColumn("bars", evaluate_once(bars_in_span)), span, keys
    ).filter("bar_count > 0")


def filter_complete_sequences(
    sequences: DataFrame, steps: int, alike_in: str | None = None
) -> DataFrame:
    """Keep sequences of exactly ``steps`` bars. If ``alike_in`` is set, that field must be equal in all bars."""
    complete = sequences.filter(col("bar_count") == steps)
    if alike_in is None:
        return complete
    return complete.filter(
        forall("bars", lambda bar: bar[alike_in].eqNullSafe(get("bars", 0)[alike_in]))
    )


def build_full_sequences(
    bars: DataFrame,
    bar_length: timedelta,
    span: timedelta,
    columns: Sequence[str],
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Build the sliding sequences that have no missing bars. Faster than filtering, for bars on a regular grid."""
    grid = Grid(bar_length)
    steps = grid.steps(span, "span")
    return blocks_to_full_sequences(
        Blocks.cut(bars, keys, grid, steps - 1), steps, columns
    )


def blocks_to_full_sequences(
    blocks: Blocks, steps: int, columns: Sequence[str]
) -> DataFrame:
    """Like ``build_full_sequences``, for bars that are already partitioned into blocks."""
    blocks.history_after(steps - 1)
    bucket = col(BUCKET)
    window = blocks.in_time_order
    bar = struct(blocks.grid.start(bucket).alias("window_start"), *columns)
    sequences = blocks.rows.withColumn(
        "bars", collect_list(bar).over(window.rangeBetween(1 - steps, 0))
    )
    complete = sequences.filter((bucket >= col(BLOCK_START)) & (size("bars") == steps))
    spans = complete.withColumn("span_start", blocks.grid.start(bucket + 1 - steps))
    return _with_span_bounds(spans, steps * blocks.grid.length, blocks.keys)


def blocks_to_sequences(
    blocks: Blocks,
    steps: int,
    columns: Sequence[str],
    partial: bool = False,
    overlapping: bool = True,
) -> DataFrame:
    """Build the sliding or tumbling sequences that end within each block, excluding its lookback history.

    Incomplete sequences are included only if ``partial`` is set.
    """
    span = steps * blocks.grid.length
    if partial:
        blocks.history_after(steps - 1)
        first_end = greatest(BUCKET, BLOCK_START)
        last_end = least(col(BUCKET) + steps, BLOCK_END) - 1
        replicated = blocks.rows.filter(first_end <= last_end).withColumn(
            "last_bucket", explode(sequence(first_end, last_end))
        )
        start_buckets = {
            "window_start": col(BUCKET),
            "span_start": col("last_bucket") + 1 - steps,
        }
        timestamped = replicated.withColumns(
            {name: blocks.grid.start(bucket) for name, bucket in start_buckets.items()}
        )
        sequences = _with_span_bounds(
            _collect_bars(timestamped, "span_start", columns, blocks.identity),
            span,
            blocks.keys,
        )
    else:
        sequences = blocks_to_full_sequences(blocks, steps, columns)
    return (
        sequences
        if overlapping
        else sequences.filter(col("span_start") == Grid(span).floor("span_start"))
    )


def explode_sequences(
    sequences: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return one row per sequence and bar, with the bar's index in ``step``."""
    return (
        sequences.select(*keys, *SPAN_COLUMNS, posexplode("bars").alias("step", "bar"))
        .select("*", "bar.*")
        .drop("bar")
    )


def _collect_bars(
    bars: DataFrame, period_col: str, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    sorted_bars = sort_array(collect_list(struct("window_start", *columns)))
    return bars.groupBy(period_col, *keys).agg(sorted_bars.alias("bars"))


def _with_span_bounds(
    sequences: DataFrame, span: timedelta, keys: Sequence[str]
) -> DataFrame:
    return sequences.select(
        *keys,
        "span_start",
        shift_timestamp("span_start", span).alias("span_end"),
        size("bars").alias("bar_count"),
        "bars",
    )

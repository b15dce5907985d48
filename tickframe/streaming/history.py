"""Custom stateful processors that let batch operators with a lookback run on a stream.

Spark does not support window functions on streams, and an idle series sends no rows that could trigger gap filling.
These processors buffer recent rows in state and register an event-time timer. Whenever the watermark closes more
buckets, they emit those buckets with their history, even if no new rows arrived. The batch operators then run
unchanged on each micro-batch, so streaming and batch results match.

Each state key covers a shard of many series, so the number of Python calls doesn't grow with the number of series.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tickframe.functions.times import MILLISECOND, Grid
from tickframe.operators.blocks import (
    BLOCK_END,
    BLOCK_START,
    BUCKET,
    Blocks,
    with_buckets,
)
from tickframe.streaming.clock import CLOCK_OFFSET, CLOSES_AT
from tickframe.streaming.run import Sink, StreamJob, StreamRun

FIRST_OPEN = "first_open"
CHUNK_COMPACTION_THRESHOLD = 16


class _ClosedBucketProcessor(StatefulProcessor):
    """Base processor that stores rows in chunks and calls ``_advance`` on new rows or when the pending bucket closes."""

    def __init__(self, grid: Grid, keys: Sequence[str]) -> None:
        self._bucket_millis = grid.length // MILLISECOND
        self._offset_millis = CLOCK_OFFSET // MILLISECOND
        self._keys = list(keys)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._awaited = handle.getValueState("awaited", "bucket bigint")
        self._chunks = handle.getListState("chunks", "rows binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        (pending_bucket,) = self._awaited.get() or (None,)
        first_open = (
            timerValues.getCurrentWatermarkInMs() - self._offset_millis
        ) // self._bucket_millis
        if pending_bucket is None:
            yield from self._advance(key, rows, first_open, None, [])
        else:
            self._handle.deleteTimer(self._closing_time(pending_bucket))
            chunks = [
                pa.ipc.open_stream(chunk).read_all() for (chunk,) in self._chunks.get()
            ]
            yield from self._advance(key, rows, first_open, pending_bucket, chunks)

    def handleExpiredTimer(
        self, key, timerValues, expiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        return self.handleInputRows(key, [], timerValues)

    def _keep(self, pdf: pd.DataFrame, instead_of_all: bool) -> None:
        if instead_of_all:
            self._chunks.clear()
        self._chunks.appendValue(
            (pa.ipc.serialize_pandas(pdf, preserve_index=False).to_pybytes(),)
        )

    def _await(self, bucket: int) -> None:
        self._awaited.update((bucket,))
        self._handle.registerTimer(self._closing_time(bucket))

    def _forget(self) -> None:
        self._awaited.clear()
        self._chunks.clear()

    def _closing_time(self, bucket: int) -> int:
        return (bucket + 1) * self._bucket_millis + self._offset_millis


def _merge_chunks(chunks: Sequence[pa.Table]) -> list[pd.DataFrame]:
    return (
        [
            pa.concat_tables(chunks, promote_options="permissive").to_pandas(
                ignore_metadata=True
            )
        ]
        if chunks
        else []
    )


class EmitClosedBuckets(_ClosedBucketProcessor):
    """Emit newly closed buckets together with their lookback history.

    State is keyed by shard and block, so even a long backlog for a single series is distributed across tasks.

    Each micro-batch appends a chunk without rewriting existing ones. Chunks are compacted when their count reaches
    the threshold, or as soon as a series has no remaining rows that can affect a future bucket.
    """

    def __init__(self, grid: Grid, keys: Sequence[str], history: int) -> None:
        super().__init__(grid, keys)
        self._history = history

    def _advance(
        self,
        key: tuple,
        input_pdfs: Iterable[pd.DataFrame],
        first_open: int,
        pending_bucket: int | None,
        chunks: list[pa.Table],
    ) -> Iterator[pd.DataFrame]:
        _, block_start, block_end = key
        start = block_start if pending_bucket is None else pending_bucket
        end = max(min(first_open, block_end), start)
        buffered, retained = _merge_chunks(chunks), []
        for pdf in chain(buffered, input_pdfs):
            if end > start:
                yield pdf[pdf[BUCKET] >= start - self._history].assign(
                    **{BLOCK_START: start, BLOCK_END: end}
                )
            if end < block_end:
                retained.append(pdf[pdf[BUCKET] >= end - self._history])
        if not any(map(len, retained)):
            if chunks:
                self._forget()
            return
        has_expired_series = buffered and len(
            buffered[0].value_counts(self._keys)
        ) > len(retained[0].value_counts(self._keys))
        should_compact = has_expired_series or len(chunks) >= CHUNK_COMPACTION_THRESHOLD
        if unsaved := list(
            filter(len, retained if should_compact else retained[len(buffered) :])
        ):
            self._keep(pd.concat(unsaved), instead_of_all=should_compact)
        self._await(end)


class CarryForwardLastRows(_ClosedBucketProcessor):
    """Carry each series' latest row forward until ``stop``, re-emitting it in the bucket before the next to close."""

    def __init__(self, grid: Grid, keys: Sequence[str], stop: datetime) -> None:
        super().__init__(grid, keys)
        self._stop = grid.bucket_at(stop)

    def _advance(
        self,
        key: tuple,
        input_pdfs: Iterable[pd.DataFrame],
        first_open: int,
        pending_bucket: int | None,
        chunks: list[pa.Table],
    ) -> Iterator[pd.DataFrame]:
        latest_pdf = None
        for pdf in chain(_merge_chunks(chunks), input_pdfs):
            yield pdf.assign(**{FIRST_OPEN: min(first_open, self._stop)})
            latest_pdf = (
                pd.concat([latest_pdf, pdf])
                .sort_values(BUCKET)
                .drop_duplicates(self._keys, keep="last")
            )
        if latest_pdf is None or first_open >= self._stop:
            self._forget()
        else:
            self._keep(
                latest_pdf.assign(**{BUCKET: first_open - 1}), instead_of_all=True
            )
            self._await(first_open)


def build_closed_blocks(
    bars: DataFrame, keys: Sequence[str], grid: Grid, history: int, run: StreamRun
) -> Blocks:
    """Build a stream of blocks from a stream of closed bars.

    Excluding lookback history, each bucket is emitted in exactly one block and one micro-batch. Series with the same
    first key get the same block boundaries.
    """
    blocks = Blocks.cut(bars.drop(CLOSES_AT), keys, grid, history)
    processor = EmitClosedBuckets(grid, keys, history)
    return replace(
        blocks,
        rows=_transform_with_state_by_shard(
            blocks.rows, keys[0], [BLOCK_START, BLOCK_END], processor, run
        ),
    )


def with_last_rows(
    bars: DataFrame, keys: Sequence[str], grid: Grid, stop: datetime, run: StreamRun
) -> DataFrame:
    """Return closed bars by ``bucket``, plus each series' preceding bar. ``first_open`` marks the micro-batch's end."""
    bucketed_df = with_buckets(bars.drop(CLOSES_AT), grid).withColumn(
        FIRST_OPEN, col(BUCKET)
    )
    return _transform_with_state_by_shard(
        bucketed_df, keys[0], [], CarryForwardLastRows(grid, keys, stop), run
    )


def _transform_with_state_by_shard(
    df: DataFrame,
    shard_key: str,
    extra_keys: Sequence[str],
    processor: StatefulProcessor,
    run: StreamRun,
) -> DataFrame:
    sharded_df = df.withColumn(
        "shard", pmod(xxhash64(shard_key), lit(run.state_shards))
    )
    groups = sharded_df.groupBy("shard", *extra_keys)
    return groups.transformWithStateInPandas(
        processor, sharded_df.schema.toNullable(), "append", "eventTime"
    ).drop("shard")


def start_blocks(
    blocks: Blocks, compute: Callable[[Blocks], DataFrame], sink: Sink, run: StreamRun
) -> StreamJob:
    """Run the batch operator ``compute`` on every micro-batch of ``blocks`` and pass its result to ``sink``."""
    return run.start(blocks.rows, make_compute_sink(blocks, compute, sink))


def make_compute_sink(
    blocks: Blocks, compute: Callable[[Blocks], DataFrame], sink: Sink
) -> Sink:
    return lambda batch_df, batch_id: sink(
        compute(blocks.with_rows(batch_df)), batch_id
    )

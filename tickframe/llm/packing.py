"""Pack tokenized documents into fixed-length training sequences using bin completion.

Documents are hash-partitioned into pools, each a representative sample of the length distribution. A single task
tokenizes and packs each pool, so texts are shuffled once and token ids are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from tickframe.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    slice_text_batches,
    to_binary,
)
from tickframe.llm.bin_completion import pack_sizes
from tickframe.llm.frames import DOC_KEYS, AliasedFrame
from tickframe.llm.tokens import Encoder
from tickframe.llm.workers import broadcast_with_code, configure_workers

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary, sequence_id long, offset long"
TOKENIZE_BATCH_BYTES = 2 << 20
MAX_TASKS = 1 << 16
SEQUENCE_BITS = 40


@dataclass(frozen=True)
class PackingSettings:
    """Settings for tokenization and sequence packing.

    ``tokenizer_file`` is read on the driver. ``end_id`` is the EOS token appended to every document.

    Each pool holds about ``pool_size`` documents and adds half a sequence of padding on average. Each search over a
    pool is limited to ``effort`` steps per piece and keeps the best packing found.
    """

    tokenizer_file: str
    end_id: int
    length: int = 1024
    pool_size: int = 8192
    effort: int = 12

    def __post_init__(self) -> None:
        if min(self.length, self.pool_size) < 1:
            raise ValueError("length and pool_size must be positive")


def pack_documents(docs: DataFrame, settings: PackingSettings) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with schema ``PIECES_SCHEMA``.

    ``token_ids`` holds little-endian unsigned 32-bit integers.

    Only documents longer than a sequence are split: the remainder comes first, followed by full-length pieces.
    Null and empty texts produce only the EOS token. Duplicate rows and rows with a null id count as separate
    documents, so an upsampled corpus keeps its copies. Equal-length pieces are assigned in id order, so reruns are
    deterministic. Other columns are ignored. Empty input returns no rows.
    """
    configure_workers(docs.sparkSession)
    aliased = AliasedFrame.of(docs)
    encoder = broadcast_with_code(docs.sparkSession, Encoder(settings.tokenizer_file))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            _tokenize_into_pieces(batch, encoder.value, settings)
            for batch in slice_text_batches(batches, "text", TOKENIZE_BATCH_BYTES)
        )
        next_sequence_id = TaskContext.get().partitionId() << SEQUENCE_BITS
        for pool in _iter_packing_pools(pieces, settings):
            sequence_indices, offsets = _assign_to_sequences(
                pool["length"].to_numpy(), settings
            )
            pool = pool.append_column(
                "sequence_id", pa.array(next_sequence_id + sequence_indices)
            )
            yield from pool.append_column("offset", pa.array(offsets)).to_batches()
            next_sequence_id += int(sequence_indices.max()) + 1

    partitioned_df = aliased.identified().repartition(
        min(docs.count() // settings.pool_size + 1, MAX_TASKS), *DOC_KEYS
    )
    sorted_df = partitioned_df.sortWithinPartitions(*DOC_KEYS).select(
        aliased["doc_id"].cast("long"), aliased["text"]
    )
    return sorted_df.toDF("doc_id", "text").mapInArrow(pack_partition, PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``token_ids`` and the ``doc_ids`` and ``lengths`` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id", token_ids, "parts.doc_id", "parts.length"
    ).toDF("sequence_id", "token_ids", "doc_ids", "lengths")


def _tokenize_into_pieces(
    batch: pa.RecordBatch, encoder: Encoder, settings: PackingSettings
) -> pa.Table:
    token_ids, offsets = encoder.encode(batch["text"])
    token_ids = np.insert(token_ids, offsets[1:], settings.end_id)
    sizes = np.diff(offsets) + 1
    piece_offsets = sizes_to_offsets(-(-sizes // settings.length))
    doc_indices = offsets_to_segment_ids(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    ends = (
        (sizes[doc_indices] - 1) % settings.length + 1 + piece_indices * settings.length
    )
    starts = np.maximum(ends - settings.length, 0)
    return pa.table(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "token_ids": to_binary(token_ids, sizes_to_offsets(ends - starts)),
        }
    )


def _iter_packing_pools(
    pieces: Iterator[pa.Table], settings: PackingSettings
) -> Iterator[pa.Table]:
    """Yield pools of pieces to pack together.

    Full-length pieces are emitted immediately. The rest are buffered, and an oversized partition is flushed as
    multiple pools.
    """
    buffer: list[pa.Table] = []
    for table in pieces:
        is_full = table["length"].to_numpy() == settings.length
        buffer.append(table.filter(~is_full))
        if is_full.any():
            yield table.filter(is_full)
        if sum(map(len, buffer)) >= 2 * settings.pool_size:
            yield pa.concat_tables(buffer)
            buffer = []
    if sum(map(len, buffer)):
        yield pa.concat_tables(buffer)


def _assign_to_sequences(
    lengths: np.ndarray, settings: PackingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and its offset within that sequence."""
    bins = pack_sizes(
        Counter(lengths.tolist()),
        settings.length,
        settings.effort * max(len(lengths), 1000),
    )
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_offsets = sizes_to_offsets(np.fromiter(map(len, bins), np.int64))
    sequence_indices = offsets_to_segment_ids(bin_offsets)
    cumulative_lengths = sizes_to_offsets(slot_lengths)
    offsets = (
        cumulative_lengths[:-1] - cumulative_lengths[bin_offsets[sequence_indices]]
    )
    piece_to_slot = np.empty(len(lengths), np.int64)
    piece_to_slot[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    return sequence_indices[piece_to_slot], offsets[piece_to_slot]

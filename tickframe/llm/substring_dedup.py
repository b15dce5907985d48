"""Cross-document substring deduplication, with a count-min sketch as the prefilter.

Documents are hash-partitioned into blocks. The texts are shuffled once and read in three passes:

1. Each block sketches its sliding word windows, and the sketches are merged.
2. Candidate duplicate windows are grouped by their 128-bit fingerprint to find their earliest document. The sketch
   never underestimates, so there are no false negatives.
3. Each block removes the windows that occur in an earlier document.

Each block emits a given counter or window only once, so common passages do not create hot keys.
Blocks sort their rows before each order-dependent pass, so tasks are safe to retry.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickframe.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    offsets_to_segment_ids,
    run_offsets,
    to_binary,
)
from tickframe.llm.count_min import CountMinSketch, merge_slices
from tickframe.llm.frames import DOC_KEYS, NULL_ID_RANK, AliasedFrame
from tickframe.llm.words import TokenizedTexts, windows
from tickframe.llm.workers import configure_workers

# Typical word length in bytes, including the space. Only used to size the sketch and tasks; doesn't affect results.
BYTES_PER_WORD = 6
WINDOWS_PER_PARTITION = 1 << 20

MESSAGE_SCHEMA = "block long, part long, content binary"
RESULT_SCHEMA = "kept_text string, n_words long, n_removed long, removed_words array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Window size (``width`` words) and sketch size (``depth`` rows, each scaled by ``counters_per_window``).

    With the defaults, about 5% of unique windows reach the exact check as false positives, at any corpus size.
    """

    width: int = 13
    depth: int = 2
    counters_per_window: float = 4.0
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if min(self.width, self.depth, self.counters_per_window, self.block_bytes) <= 0:
            raise ValueError("all settings must be positive")


def remove_repeated_passages(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Adds ``kept_text`` (the remaining words, joined by single spaces), ``n_words``, ``n_removed`` and
    ``removed_words``, the removed 0-based ``(start, end)`` ranges. Windows are matched against the original input,
    not the deduplicated text.

    Every row is returned. A null text has no words, and nothing is removed from texts shorter than a window. Rows
    with the same id, including duplicate rows, are not deduplicated against each other. Documents with a null id tie
    for the last rank. Each text is processed whole, using memory proportional to its length. Empty input returns no
    rows.
    """
    configure_workers(docs.sparkSession)
    aliased = AliasedFrame.of(docs)
    text_bytes, row_count = aliased.rows.agg(
        F.sum(octet_length(aliased["text"])), count("*")
    ).first()
    expected_windows = (text_bytes or 0) // BYTES_PER_WORD
    sketch = CountMinSketch(
        settings.depth, int(expected_windows * settings.counters_per_window) + 1
    )
    passes = _BlockPasses(
        aliased.private("text"),
        settings.width,
        sketch,
        expected_windows // WINDOWS_PER_PARTITION + 1,
    )

    block_count = ((text_bytes or 0) + 64 * row_count) // settings.block_bytes + 1
    bucketed_df = aliased.identified().withColumn(
        "block", pmod(xxhash64(*DOC_KEYS), lit(block_count))
    )
    distinct_df = (
        bucketed_df.repartition("block")
        .groupBy("block", "doc_rank", *aliased.rows.columns)
        .count()
    )
    blocks = distinct_df.groupBy("block")

    slices_df = blocks.applyInArrow(
        lambda block: passes.sketch_block(block), MESSAGE_SCHEMA
    )
    estimates_df = slices_df.groupBy("part").applyInArrow(
        _merge_sketches, MESSAGE_SCHEMA
    )
    candidates_df = blocks.cogroup(estimates_df.groupBy("block")).applyInArrow(
        lambda block, estimates: passes.report_suspects(block, estimates),
        "block long, part long, content binary, ranks binary",
    )
    duplicate_flags_df = candidates_df.groupBy("part").applyInArrow(
        _find_earlier_occurrences, MESSAGE_SCHEMA
    )
    deduped_df = blocks.cogroup(duplicate_flags_df.groupBy("block")).applyInArrow(
        lambda block, messages: passes.cut_block(block, messages),
        StructType([*distinct_df.schema, *StructType.fromDDL(RESULT_SCHEMA)]),
    )
    expanded_df = deduped_df.select(
        "*", explode(array_repeat(lit(True), col("count").cast("int")))
    )
    return aliased.release(
        expanded_df, "kept_text", "n_words", "n_removed", "removed_words"
    )


@dataclass(frozen=True)
class _BlockPasses:
    """The per-block logic of the three deduplication passes."""

    text: str
    width: int
    sketch: CountMinSketch
    part_count: int

    def sketch_block(self, block: pa.Table) -> pa.Table:
        words = TokenizedTexts.of(block[self.text])
        fingerprints, _, _ = windows(words.fingerprints(), words.bounds, self.width)
        return _build_messages(block, *self.sketch.slices(fingerprints))

    def report_suspects(self, block: pa.Table, estimates: pa.Table) -> pa.Table:
        """Emit each distinct candidate window with its minimum rank, by partition, plus state for the final pass.

        The block state holds each candidate's start position and the index of its emitted fingerprint; -1 marks a
        duplicate from an earlier document in this block. The state is sent under its own negative partition id.
        """
        block = self._in_order(block)
        words = TokenizedTexts.of(block[self.text])
        fingerprints, starts, offsets = windows(
            words.fingerprints(), words.bounds, self.width
        )
        candidates = np.flatnonzero(
            self.sketch.seen_twice(fingerprints, estimates.sort_by("part")["content"])
        )
        partition_ids = (
            fingerprints[candidates, 1] % np.uint64(self.part_count)
        ).astype(np.int64)
        partition_ids, candidates = np.divmod(
            np.sort(partition_ids * len(starts) + candidates), max(len(starts), 1)
        )
        fingerprints = fingerprints.take(candidates, axis=0)
        ranks = block["doc_rank"].to_numpy()[
            offsets_to_segment_ids(offsets)[candidates]
        ]

        fingerprint_ids = _factorize_fingerprints(fingerprints)
        first_indices = np.flatnonzero(
            np.diff(np.maximum.accumulate(fingerprint_ids), prepend=-1)
        )
        partition_offsets = run_offsets(partition_ids[first_indices])
        messages = _build_messages(
            block,
            partition_ids[first_indices[partition_offsets[:-1]]],
            to_binary(fingerprints[first_indices], partition_offsets),
        )
        state = _encode_block_state(
            starts[candidates],
            np.where(
                ranks[first_indices][fingerprint_ids] < ranks, -1, fingerprint_ids
            ),
        )
        state_message = _build_messages(
            block, np.array([-1 - block["block"][0].as_py()]), pa.array([state])
        )
        messages = messages.append_column(
            "ranks", to_binary(ranks[first_indices], partition_offsets)
        )
        return pa.concat_tables([messages, state_message], promote_options="default")

    def cut_block(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        block = self._in_order(block)
        payloads = messages.sort_by("part")["content"]
        words = TokenizedTexts.of(block[self.text])
        starts, fingerprint_ids = _decode_block_state(payloads[0].as_py())
        is_duplicate = np.append(from_binary(payloads[1:], "?")[0], True)
        is_removed = np.zeros(len(words.values), bool)
        is_removed[starts[is_duplicate[fingerprint_ids]]] = True
        for _ in range(self.width - 1):
            is_removed[1:] |= is_removed[:-1]
        return pa.table(
            {
                **dict(zip(block.column_names, block.columns)),
                **_build_result_columns(words, is_removed),
            }
        )

    def _in_order(self, block: pa.Table) -> pa.Table:
        return block.sort_by([("doc_rank", "ascending"), (self.text, "ascending")])


def _build_messages(
    block: pa.Table, partition_ids: np.ndarray, payloads: pa.Array
) -> pa.Table:
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(partition_ids)),
            "part": partition_ids,
            "content": payloads,
        }
    )


def _merge_sketches(slices: pa.Table) -> pa.Table:
    return slices.select(["block", "part"]).append_column(
        "content", merge_slices(slices["content"])
    )


def _find_earlier_occurrences(candidates: pa.Table) -> pa.Table:
    """Flag candidate windows that occur in an earlier document of another block. Block state is passed through."""
    if candidates["part"][0].as_py() < 0:
        return candidates.drop_columns("ranks")
    ranks, offsets = from_binary(candidates["ranks"], "<i8")
    fingerprint_ids = _factorize_fingerprints(
        from_binary(candidates["content"], "<u8")[0].reshape(-1, 2)
    )
    min_ranks = np.full(len(ranks), NULL_ID_RANK)
    np.minimum.at(min_ranks, fingerprint_ids, ranks)
    return candidates.select(["block", "part"]).append_column(
        "content", to_binary(min_ranks[fingerprint_ids] < ranks, offsets)
    )


def _factorize_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Encode fingerprints as integer ids, assigned in order of first appearance."""
    keys = pa.Array.from_buffers(
        pa.binary(16), len(fingerprints), [None, pa.py_buffer(fingerprints.tobytes())]
    )
    return keys.dictionary_encode().indices.to_numpy().astype(np.intp)


def _encode_block_state(starts: np.ndarray, fingerprint_ids: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress both arrays. Most deltas are small, so the high bytes compress well."""
    deltas = np.diff(np.stack([starts, fingerprint_ids]), prepend=0).astype("<i4")
    return zstandard.compress(
        deltas.ravel().view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decode_block_state(state: bytes) -> np.ndarray:
    deltas = (
        np.frombuffer(zstandard.decompress(state), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<i4")
    )
    return np.cumsum(deltas.reshape(2, -1), axis=1)


def _build_result_columns(
    words: TokenizedTexts, is_removed: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    kept_offsets = sizes_to_offsets(~is_removed)[words.bounds]
    kept_words = pa.ListArray.from_arrays(
        kept_offsets, words.values.filter(~is_removed).cast(pa.string())
    )
    doc_indices = offsets_to_segment_ids(words.bounds)
    span_offsets = run_offsets(is_removed, doc_indices)
    starts, ends = (
        offsets[is_removed[span_offsets[:-1]]]
        for offsets in (span_offsets[:-1], span_offsets[1:])
    )
    doc_starts = words.bounds[doc_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return {
        "kept_text": pc.binary_join(kept_words, " "),
        "n_words": np.diff(words.bounds),
        "n_removed": np.diff(words.bounds - kept_offsets),
        "removed_words": pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds), spans
        ),
    }

"""Deduplication of multi-line passages using content-defined chunking.

A rolling hash over the last few lines sets the chunk boundaries, so a shared passage is split the same way wherever
it appears. Chunks are first counted by hash alone. Only chunks with a repeated hash are shuffled with their bytes,
and only an exact byte match counts as a duplicate. Both steps are aggregations, so very frequent chunks are combined
map-side before the shuffle.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    struct,
    when,
)

from tickframe.llm.arrays import slice_text_batches
from tickframe.llm.frames import DOC_KEYS, AliasedFrame, with_columns_evaluated_once
from tickframe.llm.workers import configure_workers

# The rolling hash is a polynomial in the line hashes, modulo a Mersenne prime.
MODULUS = 2**61 - 1
BASE = 1_000_000_007


@dataclass(frozen=True)
class ChunkingSettings:
    """Settings for content-defined chunking.

    A chunk ends when the hash of the last ``window`` lines is divisible by ``mean_lines``, or after ``max_lines``.
    A duplicate must have at least ``min_lines`` non-blank lines. A shorter chunk is merged with preceding chunks until
    it has enough, and separately with following chunks, so every line is compared if the text meets that minimum.
    """

    window: int = 2
    mean_lines: int = 3
    max_lines: int = 32
    min_lines: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.window, self.mean_lines, self.min_lines) < 1
            or self.max_lines < self.min_lines
        ):
            raise ValueError(
                "the line counts must be positive, and max_lines at least min_lines"
            )

    def chunks(
        self, lines: Sequence[bytes], with_short: bool = False
    ) -> Iterator[tuple[int, int]]:
        """Yield the half-open line ranges of the chunks that meet ``min_lines``, or of all chunks if ``with_short``."""
        nonblank_counts = _cumulative_nonblank_counts(lines)
        hashes = [0] * self.window + [xxhash.xxh3_64_intdigest(line) for line in lines]
        outgoing_weight = pow(BASE, self.window, MODULUS)
        rolling_hash, offsets = 0, [0]
        for end, (outgoing, incoming) in enumerate(
            zip(hashes, hashes[self.window :]), 1
        ):
            rolling_hash = (
                rolling_hash * BASE + incoming - outgoing * outgoing_weight
            ) % MODULUS
            if (
                rolling_hash % self.mean_lines == 0
                or end - offsets[-1] == self.max_lines
                or end == len(lines)
            ):
                # Collapse consecutive blank chunks, otherwise ``spans`` would merge each one with all the others.
                if (
                    len(offsets) > 1
                    and nonblank_counts[end] == nonblank_counts[offsets[-2]]
                ):
                    offsets.pop()
                offsets.append(end)
        for start, end in pairwise(offsets):
            if (
                with_short
                or nonblank_counts[end] - nonblank_counts[start] >= self.min_lines
            ):
                yield start, end

    def spans(self, lines: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return sorted, possibly overlapping ranges eligible for removal, extending short chunks in each direction."""
        offsets = [0, *(end for _, end in self.chunks(lines, with_short=True))]
        counts = _cumulative_nonblank_counts(lines)
        boundary_counts = [counts[offset] for offset in offsets]
        spans = set()
        for start, end in pairwise(offsets):
            first = bisect_right(boundary_counts, counts[end] - self.min_lines) - 1
            last = bisect_left(boundary_counts, counts[start] + self.min_lines)
            if first >= 0:
                spans.add((offsets[first], end))
            if last < len(offsets):
                spans.add((start, offsets[last]))
        return sorted(spans)

    def digest(self, chunk: bytes) -> bytes:
        """Hash a chunk for the first counting pass. A collision only costs an extra byte comparison."""
        return xxhash.xxh3_64_digest(chunk)


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Remove from each ``text`` the chunks that occur earlier in it or in a document with a smaller ``doc_id``.

    Adds ``removed_lines`` (disjoint, zero-based ``(start, end)`` ranges) and ``n_removed_lines``. Lines are split
    on ``\\n``. Every row is returned. Null and empty texts are unchanged, and a fully duplicated text becomes empty.
    Documents with a null id sort last. Rows with the same id and text are treated as one document and get the same
    result; different texts that share an id are ordered by hash. Empty input produces no rows.
    """
    configure_workers(docs.sparkSession)
    aliased = AliasedFrame.of(docs)
    text_col = aliased.private("text")
    rows = aliased.identified()

    hashed = _extract_chunk_occurrences(
        rows.select(*DOC_KEYS, text_col), text_col, chunking
    )
    by_hash = hashed.groupBy("content").agg(
        count("*").alias("times"), F.min("place").alias("place")
    )
    unique_chunks = _group_by_document(by_hash.filter("times = 1")).agg(
        collect_list("number").alias("unique"),
        (count("*") == F.max("chunks")).alias("all_unique"),
    )
    with_unique = rows.join(unique_chunks.hint("merge"), list(DOC_KEYS), "left")
    is_candidate = ~col("all_unique").eqNullSafe(True)

    # Both consumers of ``with_unique`` read all its columns, so Spark can reuse the exchange and shuffle texts once.
    by_bytes = _extract_chunk_occurrences(
        with_unique.filter(is_candidate), text_col, chunking
    ).groupBy("content")
    first_seen = _group_by_document(by_bytes.agg(F.min("place").alias("place"))).agg(
        collect_list("number").alias("first")
    )
    keep_ids = flatten(array_compact(array("unique", "first")))
    joined = with_unique.join(first_seen.hint("merge"), list(DOC_KEYS), "left")
    deduped = with_columns_evaluated_once(
        joined,
        cut=_remove_duplicate_chunks(
            when(is_candidate, col(text_col)), keep_ids, chunking
        ),
    )
    return aliased.release(
        deduped,
        text=coalesce("cut.text", text_col),
        removed_lines=col("cut.removed"),
        n_removed_lines=col("cut.count"),
    )


def _cumulative_nonblank_counts(lines: Sequence[bytes]) -> list[int]:
    """Return the number of non-blank lines before each line, followed by the total."""
    return list(
        accumulate((bool(line) and not line.isspace() for line in lines), initial=0)
    )


def _group_by_document(chunks: DataFrame) -> GroupedData:
    return chunks.select("place.*").groupBy(*DOC_KEYS)


def _split_lines(texts: pa.Array) -> Iterator[list[bytes]]:
    return (
        (text or b"").split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist()
    )


def _extract_chunk_occurrences(
    rows: DataFrame, text_col: str, chunking: ChunkingSettings
) -> DataFrame:
    """Return the location (``place``) and ``content`` of each chunk.

    The first pass emits every chunk's digest. If ``rows`` has a ``unique`` column, the chunks it lists are skipped
    and the rest are emitted as raw bytes.
    """
    is_second_pass = "unique" in rows.columns

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, text_col):
            unique_ids = (
                batch["unique"].to_pylist() if is_second_pass else [None] * len(batch)
            )
            locations, contents = [], []
            for row, lines in enumerate(_split_lines(batch[text_col])):
                spans = chunking.spans(lines)
                skip_ids = set(unique_ids[row] or ())
                for chunk_id, (start, end) in enumerate(spans):
                    if chunk_id not in skip_ids:
                        chunk = b"\n".join(lines[start:end])
                        locations.append((row, chunk_id, len(spans)))
                        contents.append(
                            chunk if is_second_pass else chunking.digest(chunk)
                        )
            row_indices, chunk_ids, counts = (
                np.array(locations, np.int32).reshape(-1, 3).T
            )
            columns = [
                *batch.select(DOC_KEYS).take(row_indices),
                chunk_ids,
                counts,
                pa.array(contents, pa.binary()),
            ]
            yield pa.record_batch(columns, [*DOC_KEYS, "number", "chunks", "content"])

    chunks = rows.mapInArrow(
        extract_chunks,
        "doc_rank long, text_hash long, number int, chunks int, content binary",
    )
    return chunks.select(
        "content", struct(*DOC_KEYS, "number", "chunks").alias("place")
    )


def _merge_overlapping_ranges(
    ranges: Iterable[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Merge overlapping ranges. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for start, end in ranges:
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_duplicate_chunks(
    text: Column, keep_ids: Column, chunking: ChunkingSettings
) -> Column:
    """Remove the chunks that are not listed in ``keep_ids``. The returned text is null if nothing was removed."""
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    result_type = pa.struct(
        {"text": pa.string(), "removed": pa.list_(span_type), "count": pa.int64()}
    )

    def remove_chunks(lines: list[bytes], keep: set[int]) -> tuple:
        removed = _merge_overlapping_ranges(
            span for i, span in enumerate(chunking.spans(lines)) if i not in keep
        )
        removed_lines = {i for span in removed for i in range(*span)}
        new_text = b"\n".join(
            line for i, line in enumerate(lines) if i not in removed_lines
        )
        return new_text if removed_lines else None, removed, len(removed_lines)

    @arrow_udf("text string, removed array<struct<start: int, end: int>>, count long")
    def deduplicate_texts(texts: pa.Array, chunk_ids: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_chunks, _split_lines(texts), map(set, chunk_ids.to_pylist())),
            result_type,
        )

    return deduplicate_texts(text, keep_ids)

"""A distributed count-min sketch that only distinguishes items seen once from items seen more than once.

Each partition builds a local sketch and splits it into slices. One task merges every partition's copy of a slice and
reports back which of each partition's nonzero counters reached two. This lets the width scale with the corpus beyond
one machine's memory, because the sketch is never broadcast or collected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickframe.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    concat_ranges,
    run_offsets,
    to_binary,
)

SLICE_BITS = 22


@dataclass(frozen=True)
class CountMinSketch:
    depth: int
    width: int

    def cells(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each item's counter in each row, as an index into the flattened sketch."""
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        width = np.uint64(self.width)
        return (
            (fingerprints[:, 0] + rows * fingerprints[:, 1]) % width + rows * width
        ).view(np.int64)

    def slices(self, fingerprints: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return one partition's sketch as slice ids and encoded counters. Only nonzero counters are stored."""
        cells, counts = np.unique(self.cells(fingerprints), return_counts=True)
        offsets = run_offsets(cells >> SLICE_BITS)
        deltas = np.diff(cells, prepend=0)
        deltas[offsets[:-1]] = cells[offsets[:-1]] % (1 << SLICE_BITS)
        return cells[offsets[:-1]] >> SLICE_BITS, _to_varints(
            deltas.astype(np.uint32) << 1 | (counts > 1), offsets
        )

    def seen_twice(
        self, fingerprints: np.ndarray, slice_flags: pa.ChunkedArray
    ) -> np.ndarray:
        """Return whether each item's minimum counter reached two, given the partition's merged flags in slice order."""
        cells, inverse = np.unique(
            self.cells(fingerprints).ravel(), return_inverse=True
        )
        is_repeated = _unpack_flags(slice_flags, run_offsets(cells >> SLICE_BITS))
        return is_repeated[inverse].reshape(self.depth, len(fingerprints)).all(axis=0)


def merge_slices(partial_slices: pa.ChunkedArray) -> pa.Array:
    """Sum the per-partition copies of one slice and, for each copy, flag the counters that total at least two."""
    values, offsets = _from_varints(partial_slices)
    # The prefix sums of the deltas may overflow, but the wraparound cancels out when they are subtracted.
    prefix_sums = np.cumsum(np.append(np.uint32(0), values >> 1), dtype=np.uint32)
    cells = (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    ).astype(np.intp)
    counters = np.zeros(1 << SLICE_BITS, np.uint32)
    np.add.at(counters, cells, 1 + (values & 1))
    return _pack_flags((counters > 1).take(cells), offsets)


def _pack_flags(flags: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``flags`` into its own bitmap."""
    sizes = np.diff(offsets)
    byte_offsets = sizes_to_offsets((sizes + 7) // 8)
    padded = np.zeros(byte_offsets[-1] * 8, bool)
    padded[concat_ranges(byte_offsets[:-1] * 8, sizes)] = flags
    return to_binary(np.packbits(padded), byte_offsets)


def _unpack_flags(column: pa.ChunkedArray, offsets: np.ndarray) -> np.ndarray:
    packed, byte_offsets = from_binary(column)
    return np.unpackbits(packed).view(bool)[
        concat_ranges(byte_offsets[:-1] * 8, np.diff(offsets))
    ]


def _to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode values below 2^28 as little-endian base-128 varints. The high bit marks each value's first byte."""
    words, byte_mask = np.full((2, len(values)), [[128], [1]], "<u4")
    for i in range(4):
        remaining = values >> 7 * i
        words |= (remaining & 127) << 8 * i
        byte_mask |= np.minimum(remaining, 1) << 8 * i
    encoded = words.view(np.uint8).compress(byte_mask.view(bool))
    return to_binary(
        encoded, np.append(np.flatnonzero(encoded >= 128), len(encoded))[offsets]
    )


def _from_varints(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    encoded, byte_offsets = from_binary(column)
    starts = np.flatnonzero(encoded >= 128)
    raw_words = np.ndarray(
        len(encoded), "<u4", np.append(encoded, np.zeros(3, np.uint8)), strides=1
    )[starts]
    excess_bits = (32 - 8 * np.diff(starts, append=len(encoded))).astype(np.uint32)
    words = raw_words << excess_bits >> excess_bits
    return sum((words >> 8 * i & 127) << 7 * i for i in range(4)), np.searchsorted(
        starts, byte_offsets
    )

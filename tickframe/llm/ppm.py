"""Prediction by partial matching (PPM) with static counts, using escape method C with exclusions.

An n-gram is a byte and its preceding context, packed into an integer with the last byte least significant. The
context tree stores one sorted n-gram array per depth. A node's parent is found by masking off its first byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickframe.llm.arrays import (
    lookup_sorted,
    from_binary,
    offsets_to_segment_ids,
    run_offsets,
)

MAX_ORDER = 6
# This byte never occurs in UTF-8, so it can safely pad contexts at the start of a text.
PADDING_BYTE = 0xFF


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed n-gram per byte, each with ``order`` bytes of context, and the per-text offsets."""
    data, offsets = from_binary(texts)
    dtype = np.dtype(np.uint32 if order < 4 else np.uint64)
    padded = np.concatenate([np.zeros(dtype.itemsize, np.uint8), data])
    sliding_windows = np.ndarray(
        len(data), dtype.newbyteorder(">"), padded, offset=1, strides=1
    )
    ngrams = sliding_windows & dtype.type(_byte_mask(order + 1))
    for prefix_len in range(1, order + 1):
        pad_indices = offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1
        ngrams[pad_indices] |= dtype.type(
            int.from_bytes([PADDING_BYTE] * (order + 1 - prefix_len)) << 8 * prefix_len
        )
    return ngrams, offsets


@dataclass(frozen=True)
class _ContextLevel:
    """Symbol and escape code lengths, in bits, for all observed contexts of one order."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    depths: tuple[_ContextLevel, ...]

    @classmethod
    def of(
        cls, max_order_ngrams: np.ndarray, max_order_counts: np.ndarray, order: int
    ) -> ContextTree:
        """Build a static tree from the highest-order n-gram counts, deriving all lower-order counts from them.

        After an escape, bytes observed in the longer context are excluded. This scales all remaining probabilities
        in the shorter context by the same factor, which is included in the escape cost.
        """
        levels: list[_ContextLevel] = []
        # The order -1 fallback is a uniform distribution over all 256 byte values.
        parents = np.zeros(1, np.int64)
        parent_counts = np.ones(1)
        parent_totals = np.full(1, 256.0)
        for depth in range(order + 1):
            ngrams, inverse = np.unique(
                max_order_ngrams & _byte_mask(depth + 1), return_inverse=True
            )
            counts = np.bincount(inverse, max_order_counts)
            offsets = run_offsets(ngrams >> 8)
            starts = offsets[:-1]
            distinct_counts = np.diff(offsets)
            totals = np.add.reduceat(counts, starts) + distinct_counts
            parent_indices = np.searchsorted(parents, ngrams & _byte_mask(depth))
            remaining_prob = (
                1
                - np.add.reduceat(parent_counts[parent_indices], starts)
                / parent_totals[parent_indices[starts]]
            )
            parents = ngrams
            parent_counts = counts
            parent_totals = totals[offsets_to_segment_ids(offsets)]
            escape_bits = np.log2(totals / distinct_counts * remaining_prob)
            levels.append(
                _ContextLevel(
                    ngrams,
                    np.log2(parent_totals / counts),
                    ngrams[starts] >> 8,
                    escape_bits,
                )
            )
        return cls(tuple(levels))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length, in bits, of each n-gram's last byte.

        Includes the cost of escaping to the longest context in which that byte was observed.
        """
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        ngrams = ngrams.astype(np.int64)
        for length, level in reversed(list(enumerate(self.depths, 1))):
            ngram_found, indices = lookup_sorted(
                level.grams, ngrams[pending] & _byte_mask(length)
            )
            bits[pending[ngram_found]] += level.gram_bits[indices]
            pending = pending[~ngram_found]
            context_found, indices = lookup_sorted(
                level.contexts, (ngrams[pending] & _byte_mask(length)) >> 8
            )
            bits[pending[context_found]] += level.escape_bits[indices]
        bits[pending] += 8
        return bits


def _byte_mask(byte_count: int) -> int:
    return (1 << 8 * byte_count) - 1

"""Whitespace tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickframe.llm.arrays import sizes_to_offsets, concat_ranges, as_contiguous_array

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB


@dataclass(frozen=True)
class TokenizedTexts:
    """A flat token array with offsets. The tokens of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. Null texts produce no tokens."""
        token_lists = pc.ascii_split_whitespace(
            as_contiguous_array(texts).fill_null("")
        )
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        return cls(
            tokens.filter(is_nonempty),
            sizes_to_offsets(is_nonempty)[
                sizes_to_offsets(token_lists.value_lengths().to_numpy())
            ],
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit hash per token as two uint64 columns. Each distinct token is hashed once."""
        encoded = self.values.dictionary_encode()
        return fingerprints(encoded.dictionary).take(encoded.indices.to_numpy(), axis=0)


def fingerprints(strings: pa.Array) -> np.ndarray:
    digests = map(
        xxhash.xxh3_128_digest, strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    hashes = first * np.uint64(GOLDEN) + second
    for multiplier in (FIRST_MIXER, SECOND_MIXER):
        hashes ^= hashes >> np.uint64(30)
        hashes *= np.uint64(multiplier)
    return hashes


def number_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 31-bit codes. Unlike hashes, the IDs never collide, but are only valid within one call."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def windows(
    values: np.ndarray, offsets: np.ndarray, width: int, combine: Callable = hash_pairs
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode each text's n-grams of length ``width`` and return their codes, start indices and per-text offsets.

    The n-gram width doubles on each iteration, so the cost is logarithmic in ``width``.
    """
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:])
        current_width += shift
    ngram_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = concat_ranges(offsets[:-1], ngram_counts)
    return values.take(starts, axis=0), starts, sizes_to_offsets(ngram_counts)

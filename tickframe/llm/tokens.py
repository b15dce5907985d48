"""Text tokenization with a per-worker cache, so repeated words are not tokenized again."""

from __future__ import annotations

import json
import string
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickframe.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    slice_text_batches,
    to_binary,
)

MAX_KNOWN_BYTES = 24 << 20
BYTES_PER_CALL = 1 << 16
WORDS_PER_TEXT = 256
BEFORE, BETWEEN = 1, 2

# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """Encodes texts as token ids using a ``tokenizers`` file, without adding special tokens.

    A byte-level tokenizer never merges across word boundaries, so texts are split wherever a byte pair identifies
    such a boundary, and each segment's ids are cached. Texts are not split for any other tokenizer.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._safe_pairs = _safe_pairs(json.loads(self._definition))
        self._tokenizer: Tokenizer | None = None
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. A null text has no tokens."""
        if self._known.nbytes + self._known_ids.nbytes > MAX_KNOWN_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        segments, text_bounds = self._cut(texts)
        dict_encoded = segments.dictionary_encode()
        ids, bounds = from_binary(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices), "<u4"
        )
        return ids, bounds[text_bounds]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, bounds = from_binary(texts)
        split_types = self._safe_pairs.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = split_types == BEFORE
        is_split[bounds - 1] = False
        is_split[1:-1] |= split_types == BETWEEN
        is_split[bounds] = True
        split_points = np.flatnonzero(is_split)
        return _parts(data, split_points), np.searchsorted(split_points, bounds)

    def _look_up(self, unique_segments: pa.Array) -> pa.Array:
        """Return each segment's token ids, tokenizing and caching any cache misses."""
        positions = (
            pc.index_in(self._known, unique_segments)
            .fill_null(len(unique_segments))
            .to_numpy()
        )
        cache_indices = np.full(len(unique_segments) + 1, -1)
        cache_indices[positions] = np.arange(len(positions))
        data, bounds = from_binary(unique_segments)
        leading_split_types = self._safe_pairs[
            data[bounds[:-1]], data[np.minimum(bounds[:-1] + 1, bounds[1:] - 1)]
        ]
        for are_words in (True, False):
            misses = np.flatnonzero(
                (cache_indices[:-1] < 0)
                & ((leading_split_types == BEFORE) == are_words)
            )
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            ids = (
                self._tokenize_words(unique_segments.take(misses))
                if are_words
                else self._tokenize(unique_segments.take(misses))
            )
            self._known = pa.concat_arrays([self._known, unique_segments.take(misses)])
            self._known_ids = pa.concat_arrays([self._known_ids, ids])
        return self._known_ids.take(cache_indices[:-1])

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Tokenize segments that start at a safe split point.

        These can be concatenated, which is twice as fast, and their ids separated again by byte offset.
        """
        data, bounds = from_binary(words)
        ids, _ = from_binary(
            self._tokenize(
                _parts(data, np.append(bounds[:-1:WORDS_PER_TEXT], len(data)))
            ),
            "<u4",
        )
        token_bounds = sizes_to_offsets(self._token_bytes[ids])
        if token_bounds[-1] != len(data):
            return self._tokenize(words)
        return _parts(ids, np.searchsorted(token_bounds, bounds))

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        if self._tokenizer is None:
            self._load()
        encoded = []
        for batch in slice_text_batches(
            [pa.record_batch({"part": segments.cast(pa.large_string())})],
            "part",
            BYTES_PER_CALL,
        ):
            encodings = self._tokenizer.encode_batch_fast(
                batch["part"].to_pylist(), add_special_tokens=False
            )
            encoded += [
                np.array(encoding.ids, "<u4").tobytes() for encoding in encodings
            ]
        return pa.array(encoded, pa.large_binary())

    def _load(self) -> None:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._tokenizer = tokenizer


def _parts(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return to_binary(values, bounds).cast(pa.large_binary())


def _safe_pairs(config: dict) -> np.ndarray:
    """Build a lookup table of whether a text can be split ``BEFORE`` each byte pair or ``BETWEEN`` its two bytes."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    splits_at_spaces = (
        config.get("normalizer") is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            token["content"].isascii() and " " not in token["content"]
            for token in added_tokens
        )
    )
    split_before, split_between = np.zeros((2, 256, 256), bool)
    if splits_at_spaces:
        split_before[ord(" "), ord("!") :] = True
        split_before[ord(" "), UNICODE_SPACE_LEAD_BYTES] = False
        alnum_bytes = list((string.ascii_letters + string.digits).encode())
        punct_bytes = list(string.punctuation.encode())
        split_between[np.ix_(alnum_bytes, punct_bytes)] = split_between[
            alnum_bytes + punct_bytes, ord("\n")
        ] = True
    for content in (token["content"].encode() for token in added_tokens):
        split_before[ord(" "), content[0]] = False
        for pair in pairwise(content):
            split_between[pair] = False
    return (split_before * BEFORE + split_between * BETWEEN).astype(np.uint8)

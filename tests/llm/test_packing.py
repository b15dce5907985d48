import os
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    count_rows_by,
    with_conflicting_columns,
)
from tickframe.llm import queries, tokens
from tickframe.llm.bin_completion import bin_count_lower_bound, pack_sizes
from tickframe.llm.packing import assemble_sequences, pack_documents

PACKING = queries.training_packing()
TOKENIZER = Tokenizer.from_file(PACKING.tokenizer_file)
ENCODER = tokens.Encoder(PACKING.tokenizer_file)
FRAGMENTS = [
    *"ab1.'_< \n\t\r\x1c\x85  　é😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "\n\n",
    "<|endoftext|>",
]


def optimal_bin_count(sizes, capacity):
    """Return the minimum bin count using bitmask DP over (bin count, last bin load) states."""
    dp = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        transitions = [
            (*dp[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        ]
        dp.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in transitions
            )
        )
    return dp[-1][0]


def expected_pieces(rows):
    for doc_id, text in rows:
        token_ids = np.array(
            [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [0, *reversed(range(len(token_ids), 0, -PACKING.length))]
        for piece, (start, end) in enumerate(pairwise(boundaries)):
            yield doc_id, piece, start, end - start, token_ids[start:end].tobytes()


def assert_contiguous_sequences(pieces):
    sequences = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence_rows in sequences.values():
        *offsets, end = accumulate((row.length for row in sequence_rows), initial=0)
        assert [
            row.offset for row in sequence_rows
        ] == offsets and end <= PACKING.length
    return sequences


def assert_same_ids(encoder, tokenizer, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


def test_bin_completion_is_optimal_and_often_beats_best_fit():
    rng, num_improved = np.random.default_rng(0), 0
    for low, high in [(1, 61), (9, 31), (12, 25), (5, 40)] * 100:
        sizes = rng.integers(low, high, 10).tolist()
        bins, best_fit = (
            pack_sizes(Counter(sizes), 60, effort) for effort in (10**6, 0)
        )
        assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 60
        assert (
            bin_count_lower_bound(Counter(sizes), 60)
            <= len(bins)
            == optimal_bin_count(sizes, 60)
        )
        num_improved += len(bins) < len(best_fit)
    assert num_improved > 10


def test_bin_completion_beats_best_fit_on_large_adversarial_pool():
    size_counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert [
        len(pack_sizes(size_counts, 100, effort))
        for effort in (0, 3000 * PACKING.effort)
    ] == [1100, 900]


def test_large_pool_of_varied_lengths_reaches_lower_bound():
    size_counts = Counter(
        (
            np.random.default_rng(0).lognormal(6.5, 0.9, 6000).astype(int) % 1023 + 1
        ).tolist()
    )
    best_fit, bins = (
        pack_sizes(size_counts, 1024, effort) for effort in (0, 6000 * PACKING.effort)
    )
    assert Counter(chain(*bins)) == size_counts and max(map(sum, bins)) <= 1024
    assert bin_count_lower_bound(size_counts, 1024) == len(bins) < len(best_fit)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=5,
    )
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    assert_same_ids(ENCODER, TOKENIZER, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_with_small_cache(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_BYTES", 10)
    path = os.path.join(os.path.dirname(PACKING.tokenizer_file), name)
    encoder = tokens.Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    for texts in (["Some words,  then more.\nEnd "], ["More words", None]):
        assert_same_ids(encoder, tokenizer, texts)


def test_packing_preserves_tokens_for_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, " a" * 1023),
        (21, " a" * 1024),
        *[(22, "one row, often")] * 40,
    ]
    pieces_df = pack_documents(
        with_conflicting_columns(create_documents_df(spark, rows)),
        replace(PACKING, pool_size=16),
    ).cache()
    result = pieces_df.collect()
    assert count_rows_by(
        result, "doc_id", "piece", "start", "length", "token_ids"
    ) == Counter(expected_pieces(rows))
    expected_sequences = {
        sequence_id: b"".join(row.token_ids for row in sequence_rows)
        for sequence_id, sequence_rows in assert_contiguous_sequences(result).items()
    }
    assert (
        dict(assemble_sequences(pieces_df).select("sequence_id", "token_ids").collect())
        == expected_sequences
    )
    pieces_df.unpersist()


def test_query_is_near_optimal_and_deterministic(spark, sample_dir):
    result = queries.packed_pieces(spark, sample_dir).collect()
    docs = queries.read_documents(spark, sample_dir)
    expected = Counter(
        (*piece, zlib.crc32(token_ids))
        for *piece, token_ids in expected_pieces(docs.collect())
    )
    assert (
        count_rows_by(result, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert len(assert_contiguous_sequences(result)) <= 1.005 * bin_count_lower_bound(
        Counter(row.length for row in result), PACKING.length
    )
    rerun_result = pack_documents(docs.repartition(3), PACKING).collect()
    assert count_rows_by(
        rerun_result, "doc_id", "sequence_id", "offset"
    ) == count_rows_by(result, "doc_id", "sequence_id", "offset")


def test_empty_input(spark):
    assert pack_documents(create_documents_df(spark, []), PACKING).collect() == []

import math
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    count_rows_by,
    with_conflicting_columns,
)
from tickframe.llm import queries
from tickframe.llm.language import LanguageModel
from tickframe.llm.ppm import ContextTree, extract_ngrams

TRAINING_TEXTS = ["abracadabra abracadabra", "a", "", "cadence é bravo", "ab"]


def contexts(text, order):
    padded = b"\xff" * order + text.encode()
    for end in range(order, len(padded)):
        yield [padded[end - length : end] for length in range(order, -1, -1)], padded[
            end
        ]


def reference_code_lengths(text, order, training_texts=TRAINING_TEXTS):
    """Compute the code length in bits, byte by byte, using PPM escape method C with exclusions."""
    counts_by_context = defaultdict(Counter)
    for backoff_contexts, byte in (
        event for example in training_texts for event in contexts(example, order)
    ):
        for context in backoff_contexts:
            counts_by_context[context][byte] += 1
    bits = 0.0
    for backoff_contexts, byte in contexts(text, order):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, backoff_contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 1, 3, 4, 6])
def test_code_lengths_match_reference_and_probabilities_sum_to_one(order):
    ngrams, counts = np.unique(
        extract_ngrams(pa.array(TRAINING_TEXTS), order)[0].astype(np.int64),
        return_counts=True,
    )
    tree = ContextTree.of(ngrams, counts, order)
    texts = ["abracadabra", "", "zebra 😀 cab", "é", "bravado"]
    bits = LanguageModel(order, {"x": tree}).code_lengths(pa.array(texts))[:, 0]
    assert bits == pytest.approx(
        [reference_code_lengths(text, order) for text in texts]
    )
    for ngram in extract_ngrams(pa.array(texts), order)[0].tolist():
        assert np.exp2(
            -tree.code_lengths(ngram >> 8 << 8 | np.arange(256))
        ).sum() == pytest.approx(1)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = dict(
        queries.read_documents(spark, sample_dir, "lang").drop("text").collect()
    )
    predictions = queries.language_predictions(spark, sample_dir).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_handles_edge_case_rows_and_ties_and_scores_full_text(spark):
    # Two synthetic languages. The first has two labels to force a tie.
    training_rows = [
        (1, "la le li", None, "b"),
        (1, "la le li", None, "a"),
        (None, "zu zo zy", None, "z"),
    ]
    empty_text_rows = [(2, None, None, "c"), (3, "", None, "d")]
    model = LanguageModel.fit(
        with_conflicting_columns(
            create_documents_df(
                spark, [*EDGE_CASE_ROWS, *training_rows, *empty_text_rows]
            )
        )
    )
    assert list(model.trees) == ["a", "b", "z"]
    rows = [
        *EDGE_CASE_ROWS,
        (20, "le la"),
        (21, "la " * 5000 + "zu " * 20_000),
        (22, "12 + 3 😀"),
    ]
    predictions = model.predict(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert count_rows_by(predictions, "doc_id", "text") == Counter(rows)
    assert_conflicting_columns_preserved(predictions)
    predictions_by_id = {
        row.doc_id: (row.lang_pred, round(row.score, 2)) for row in predictions
    }
    assert [predictions_by_id[doc_id] for doc_id in (20, 21, 22, 1, 2, 3)] == [
        ("a", 0.5),
        ("z", 1),
        *[("und", 0)] * 4,
    ]


def test_max_grams_keeps_most_frequent_ngrams(spark):
    model = LanguageModel.fit(
        create_documents_df(spark, [(1, "aaaabbbccd", None, "x")]), order=0, max_grams=2
    )
    assert bytes(model.trees["x"].depths[0].grams.tolist()) == b"ab"


def test_spurious_labels_do_not_affect_other_languages(spark):
    # One synthetic language, plus 200 synthetic labels with a single-letter document each.
    training_text = generate_text("training", 5000)
    text = generate_text("unseen", 200)
    spurious_rows = [(doc_id, "q", None, f"stray {doc_id}") for doc_id in range(200)]
    model = LanguageModel.fit(
        create_documents_df(spark, [(200, training_text, None, "x"), *spurious_rows])
    )
    prediction = model.predict(create_documents_df(spark, [(1, text)])).first()
    assert prediction.lang_pred == "x"
    assert prediction.bits_per_byte == pytest.approx(
        reference_code_lengths(text, 3, [training_text]) / len(text.encode())
    )


def test_large_model_keeps_all_ngrams(spark):
    # Synthetic text of random letters and digits.
    text = "".join(
        random.Random(0).choices(string.ascii_letters + string.digits, k=1_200_000)
    )
    ngrams = np.unique(extract_ngrams(pa.array([text]), 3)[0])
    model = LanguageModel.fit(create_documents_df(spark, [(1, text, None, "x")]))
    assert len(ngrams) > 1_000_000 and np.array_equal(
        model.trees["x"].depths[3].grams, ngrams
    )


@pytest.mark.parametrize("max_grams, kept", [(4, b"abc"), (5, b"abcd")])
def test_unused_ngram_budget_is_reallocated_to_larger_languages(spark, max_grams, kept):
    docs = create_documents_df(
        spark, [(1, "aaaabbbccd", None, "x"), (2, "z", None, "y")]
    )
    model = LanguageModel.fit(docs, order=0, max_grams=max_grams)
    assert [bytes(tree.depths[0].grams.tolist()) for tree in model.trees.values()] == [
        kept,
        b"z",
    ]


def test_handles_empty_input(spark):
    model = LanguageModel.fit(create_documents_df(spark, []))
    assert model.predict(create_documents_df(spark, [])).collect() == []
    assert (
        model.predict(create_documents_df(spark, [(1, "word")])).first().lang_pred
        == "und"
    )

from collections import Counter
from itertools import product

import pytest

from tests.helpers import plan_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    get_doc_rank,
    count_rows_by,
    with_conflicting_columns,
)
from tickframe.llm import queries
from tickframe.llm.line_dedup import ChunkingSettings, remove_repeated_chunks


def reference_line_dedup(rows, chunking):
    seen_chunks, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: get_doc_rank(row[0])):
        lines, removed_indices = (text or "").encode().split(b"\n"), set()
        for start, end in chunking.spans(lines):
            if tuple(lines[start:end]) in seen_chunks:
                removed_indices.update(range(start, end))
            seen_chunks.add(tuple(lines[start:end]))
        remaining_text = b"\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        ).decode()
        results[doc_id, text] = doc_id, text and remaining_text, len(removed_indices)
    return Counter(map(results.get, rows))


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_edge_case_rows_match_sequential_reference(spark, hashes_collide):
    class ConstantHashChunking(ChunkingSettings):
        def digest(self, chunk):
            return b"same"

    chunking = ConstantHashChunking() if hashes_collide else ChunkingSettings()
    repeated_text = "\n".join([generate_text("twice", 200)] * 2)
    rows = [
        *EDGE_CASE_ROWS,
        (20, repeated_text),
        (21, "same line\n" * 200),
        *((30 + index, SHARED_TEXT) for index in range(40)),
    ]
    actual = remove_repeated_chunks(
        with_conflicting_columns(create_documents_df(spark, rows)), chunking
    ).collect()
    assert count_rows_by(
        actual, "doc_id", "text", "n_removed_lines"
    ) == reference_line_dedup(rows, chunking)
    assert {row.doc_id for row in actual if row.n_removed_lines} == {
        None,
        7,
        8,
        20,
        21,
        *range(30, 70),
    }
    assert_conflicting_columns_preserved(actual)


def test_chunk_boundaries_resynchronize_after_any_prefix():
    passage = generate_text("passage", 800).encode().split(b"\n")

    def chunk_with_prefix(prefix_length):
        lines = [b"lead %d" % index for index in range(prefix_length)] + passage
        return [
            tuple(lines[start:end]) for start, end in ChunkingSettings().chunks(lines)
        ]

    baseline = chunk_with_prefix(0)
    assert len(baseline) > 10
    assert all(
        chunk_with_prefix(prefix_length)[1 - len(baseline) :] == baseline[1:]
        for prefix_length in range(1, 12)
    )


def test_single_and_blank_lines_produce_no_chunks():
    assert list(ChunkingSettings().chunks([b"only line"])) == []
    assert (
        list(ChunkingSettings().chunks([b"", b" ", b"word", b"\r"] + [b""] * 50)) == []
    )


@pytest.mark.parametrize(
    "chunking", [ChunkingSettings(), ChunkingSettings(mean_lines=1, min_lines=3)]
)
def test_removes_all_lines_from_later_exact_duplicate(spark, chunking):
    layouts = product(
        range(chunking.min_lines, 14), ["\n", "\n\n", "\n \n" * 40], ["", "\n"]
    )
    texts = [
        padding + generate_text(seed, 8 * num_lines).replace("\n", separator) + padding
        for seed, (num_lines, separator, padding) in enumerate(layouts)
    ]
    actual = sorted(
        remove_repeated_chunks(
            create_documents_df(spark, list(enumerate(texts * 2))), chunking
        ).collect()
    )
    assert [row.text for row in actual] == texts + [""] * len(texts)
    for text, duplicate in zip(texts, actual[len(texts) :]):
        assert duplicate.n_removed_lines == text.count("\n") + 1
        assert [
            line for span in duplicate.removed_lines for line in range(*span)
        ] == list(range(duplicate.n_removed_lines))


def test_removes_all_interior_lines_of_duplicate_passage(spark):
    passage = generate_text("passage", 1600)
    rows = [
        (doc_id, f"before {doc_id}\n{passage}\nafter {doc_id}") for doc_id in range(2)
    ]
    first_doc, second_doc = sorted(
        remove_repeated_chunks(create_documents_df(spark, rows)).collect()
    )
    assert first_doc.text == rows[0][1]
    assert second_doc.text.startswith("before 1") and second_doc.text.endswith(
        "after 1"
    )
    assert set(second_doc.text.split("\n")).isdisjoint(passage.split("\n")[20:-20])


def test_short_chunk_is_removed_only_when_repeated_with_adjacent_chunk(spark):
    rows = list(enumerate(["a\nb\nc", "a\nb\nx", "y\nb\nc", "v\nb\nw"]))
    actual = sorted(
        remove_repeated_chunks(
            create_documents_df(spark, rows), ChunkingSettings(mean_lines=1)
        ).collect()
    )
    assert [row.text for row in actual] == ["a\nb\nc", "x", "y", "v\nb\nw"]


def test_span_overlap_is_bounded_for_consecutive_blank_lines():
    lines = [b"a", b"b", *[b""] * 5000, b"c", b"d"]
    assert (
        len(lines)
        <= sum(
            end - start for start, end in ChunkingSettings(mean_lines=1).spans(lines)
        )
        < 4 * len(lines)
    )


def test_texts_are_shuffled_once(spark, sample_dir):
    deduplicated_df = queries.line_chunk_dedup(spark, sample_dir)
    assert any(row.removed_lines for row in deduplicated_df.collect())
    assert plan_of(deduplicated_df).partition("Initial Plan")[0].count("FileScan") == 2


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(create_documents_df(spark, [])).collect() == []

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tickframe.storage import materialize


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    one_line = generate_text("one line", 200, per_line=200)
    clean_rows = [(100 + i, generate_text(i, 60 + i), f"s{i % 2}") for i in range(30)]
    rows = [
        *EDGE_CASE_ROWS,
        *clean_rows,
        (20, one_line),
        (21, f"{one_line} more"),
        (22, one_line),
        (23, generate_text(0, 99).upper()),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    input_dtypes, outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        outputs.append(docs.collect())
    filtered, substring_deduped, near_deduped, mixed, pieces = outputs

    def count_doc_ids(stage_rows):
        return Counter(row.doc_id for row in stage_rows)

    assert set(count_doc_ids(filtered)) == {
        7,
        8,
        -9,
        None,
        10,
        20,
        21,
        22,
        *range(100, 130),
    }
    assert [row.doc_id for row in substring_deduped if SHARED_TEXT in row.text] == [-9]
    assert all(row.n_chars == len(row.text) for row in substring_deduped)
    assert {20, 21, 22} <= set(count_doc_ids(substring_deduped)) and {20, 21, 22} & set(
        count_doc_ids(near_deduped)
    ) == {20}
    assert set(clean_rows) <= {
        (row.doc_id, row.text, row.source) for row in near_deduped
    }
    assert set(mixed) <= set(near_deduped) and all(
        count_doc_ids(mixed)[doc_id] == 2 for doc_id, *_ in clean_rows
    )
    assert_conflicting_columns_preserved(mixed)
    assert count_doc_ids(row for row in pieces if row.piece == 0) == count_doc_ids(
        mixed
    )
    assert sum(row.length for row in pieces) > sum(
        len(split_words(row.text)) for row in mixed
    )


def test_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

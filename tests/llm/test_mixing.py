from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    count_rows_by,
    with_conflicting_columns,
    split_words,
)
from tickframe.llm import queries
from tickframe.llm.mixing import MixtureSettings, mix_sources, plan_mix


def test_source_shortfall_is_redistributed_by_weight():
    source_sizes = {None: 500, "b": 20, "é": 380, "B": 100}
    assert queries.TRAINING_MIXTURE.targets(source_sizes) == {
        "B": 200,
        "b": 40,
        "é": 504,
        None: 756,
    }
    assert MixtureSettings({"b": 1}, max_epochs=3).targets(source_sizes) == {
        "B": 0,
        "b": 60,
        "é": 0,
        None: 0,
    }
    with pytest.raises(ValueError):
        MixtureSettings({"b": -1}).targets(source_sizes)


def test_sampled_size_is_within_one_document_of_each_target(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).toPandas()
    assert plan.groupby("source").target.first().sum() == pytest.approx(
        1.5 * plan["size"].sum()
    )
    assert (plan.taken <= 2 * plan["size"]).all()
    for _, source_plan in plan.groupby("source"):
        assert (source_plan.source_size == source_plan["size"].sum()).all()
        assert (
            abs(source_plan.taken.sum() - source_plan.target.iloc[0])
            <= source_plan["size"].max()
        )


def test_copy_counts_are_rounded_expected_values_regardless_of_partitioning(spark):
    rows = [
        (doc_id, "word " * (1 + doc_id % 37), "hot" if doc_id % 3 else f"s{doc_id % 4}")
        for doc_id in range(3000)
    ]
    docs = create_documents_df(spark, rows)
    mixture = MixtureSettings({"hot": 1, "s0": 1, "s1": 2, "s2": 0.1})
    plan = plan_mix(docs, mixture).toPandas()
    expected_copies = plan.target / plan.source_size
    assert ((plan.copies - expected_copies).abs() < 1).all()
    assert ((plan.copies - expected_copies).groupby(plan.source).sum().abs() < 1).all()
    mixed_df = mix_sources(docs.orderBy("text").repartition(5), mixture)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        dict(zip(plan.doc_id, plan.copies))
    )


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (20, "", "wordless"), (21, "two words", "other")]
    actual = plan_mix(
        with_conflicting_columns(create_documents_df(spark, rows)),
        MixtureSettings(queries.alternating_weights, 5, 2),
    ).collect()
    expected = Counter(
        (doc_id, len(split_words(text)), 0 if doc_id == 20 else 2)
        for doc_id, text, *_ in rows
    )
    assert count_rows_by(actual, "doc_id", "size", "copies") == expected
    assert_conflicting_columns_preserved(actual)


def test_duplicate_rows_are_sampled_separately(spark):
    assert (
        mix_sources(
            create_documents_df(spark, [(1, "word", "s")] * 100),
            MixtureSettings({"s": 1}, total_share=0.25),
        ).count()
        == 25
    )


def test_handles_empty_input(spark):
    assert (
        mix_sources(create_documents_df(spark, []), queries.TRAINING_MIXTURE).collect()
        == []
    )

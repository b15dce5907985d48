import random
from collections import Counter

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.helpers import create_df, plan_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    count_rows_by,
    with_conflicting_columns,
    split_words,
)
from tickframe.llm import quality, queries, queries_sql


def reference_quality_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_query_matches_sql(spark, sample_dir):
    assert_same_rows(
        queries.quality_verdicts(spark, sample_dir),
        run_sql(sample_dir, queries_sql.QUALITY_VERDICTS),
    )


def test_computes_edge_case_metrics_without_python_udfs_or_shuffle(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a b"),
        (21, "a b c x a b c d a b"),
        (22, "a #\n\n \n\na #\na # \n \na #"),
        (23, "a a a a"),
    ]
    evaluated_df = quality.evaluate_rules(
        with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
            "*", "'mine' AS N_Words"
        )
    )
    result = evaluated_df.collect()
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert count_rows_by(result, *columns) == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert_conflicting_columns_preserved(result)
    assert "N_Words" not in evaluated_df.columns
    assert not any(
        node in plan_of(evaluated_df) for node in ("Exchange", "Python", "InArrow")
    )


def test_random_repetitive_texts_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (size, "".join(rng.choices(["a", "b ", "É ", "ab\t", "\n", "#\x0b"], k=size)))
        for size in range(120)
    ]
    result = quality.evaluate_rules(create_documents_df(spark, rows)).collect()
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_letters",
        "n_capitals",
    )
    expected = (
        (
            doc_id,
            *reference_quality_metrics(text),
            sum(map(str.isalpha, text)),
            text.count("É"),
        )
        for doc_id, text in rows
    )
    assert count_rows_by(result, *columns) == Counter(expected)


def test_each_rule_sets_its_bit_and_policies_differ(spark):
    clean_text = generate_text(1, 80)
    failing_texts = {
        "too_short": generate_text(1, 49),
        "repeated_phrases": clean_text + " buy it now" * 40,
        "many_symbols": clean_text + " #$%&*#$%&",
        "odd_word_length": f"{clean_text} {'x' * 2000}",
        "few_letters": " ".join([clean_text, *map(str, range(10**6, 10**6 + 80))]),
        "shouting": clean_text.upper(),
        "repeated_line_text": clean_text + f"\n{'y' * 200}" * 3,
        "repeated_lines": clean_text + "\nhome" * 9,
    }
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            enumerate(
                [*failing_texts.values(), clean_text, generate_text(2, 50), None]
            ),
        )
    )
    masks = {rule.name: rule.mask for rule in quality.RULES}
    result = quality.evaluate_rules(docs).orderBy("doc_id").collect()
    assert [row.failed_rules for row in result] == [
        *map(masks.get, failing_texts),
        0,
        0,
        masks["too_short"],
    ]
    for policy, first_passing_id in (
        (quality.BASE_POLICY, 2),
        (quality.STANDARD_POLICY, 7),
        (quality.STRICT_POLICY, 8),
    ):
        filtered_df = quality.filter_by_policy(docs, policy)
        assert filtered_df.columns == docs.columns
        assert sorted(row.doc_id for row in filtered_df.collect()) == list(
            range(first_passing_id, 10)
        )


def test_ablation_matches_toggling_each_rule(spark):
    rows = [
        (mask, 10 + i) for i, mask in enumerate([0, 0, 1, 2, 3, 6, 6, 128, 130, 256])
    ]
    report = quality.ablate_rules(
        create_df(spark, rows, "failed_rules long, n_words long")
    ).collect()
    assert len(report) == len(quality.RULES)
    for row in report:
        passing_word_counts = [
            n_words
            for mask, n_words in rows
            if not mask & (quality.STANDARD_POLICY.mask ^ row.mask)
        ]
        assert (row.documents_kept, row.documents_kept_if_switched) == (
            4,
            len(passing_word_counts),
        )
        assert row.words_kept_if_switched == sum(passing_word_counts)
    assert [
        (row.failures, row.always_with, row.ever_with)
        for row in report
        if row.mask == 2
    ] == [(5, 2, 135)]


def test_empty_input(spark):
    assert (
        quality.ablate_rules(
            quality.evaluate_rules(create_documents_df(spark, []))
        ).collect()
        == []
    )


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError):
        quality.evaluate_rules(
            create_documents_df(spark, []),
            [*quality.RULES, quality.QualityRule(0, "other", "true")],
        )

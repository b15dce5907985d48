import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.helpers import plan_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    get_doc_rank,
    count_rows_by,
    with_conflicting_columns,
    split_words,
)
from tickframe.llm import queries, queries_sql
from tickframe.llm.count_min import CountMinSketch, merge_slices
from tickframe.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_repeated_passages,
)


def brute_force(rows, window_size):
    def enumerate_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(window_size))))

    min_rank_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: get_doc_rank(row[0])):
        for _, window in enumerate_windows(split_words(text)):
            min_rank_by_window.setdefault(window, get_doc_rank(doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, window in enumerate_windows(words)
            if min_rank_by_window[window] < get_doc_rank(doc_id)
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def test_query_matches_sql_and_scans_input_once(spark, sample_dir):
    deduplicated_df = queries.substring_dedup(spark, sample_dir)
    assert_same_rows(deduplicated_df, run_sql(sample_dir, queries_sql.SUBSTRING_DEDUP))
    assert plan_of(deduplicated_df).partition("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize(
    "search",
    [
        SubstringDedupSettings(),
        SubstringDedupSettings(block_bytes=100_000, counters_per_window=0.001),
        SubstringDedupSettings(5, 3, 40, 200_000),
    ],
    ids=["defaults", "saturated sketch", "many slices"],
)
def test_edge_cases_match_brute_force(spark, search):
    rng = random.Random(0)
    random_rows = [
        (100 + i, " ".join(rng.choices("ab", k=rng.randint(10, 60)))) for i in range(60)
    ]
    rows = [*EDGE_CASE_ROWS, *random_rows, (13, "again " * 13), (14, "again " * 12)]
    result = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows)), search
    ).collect()
    assert count_rows_by(
        result, "doc_id", "n_words", "n_removed", "kept_text"
    ) == Counter(brute_force(rows, search.width))
    assert_conflicting_columns_preserved(result)
    for row in result:
        removed_positions = {i for span in row.removed_words for i in range(*span)}
        assert [
            word
            for i, word in enumerate(split_words(row.text))
            if i not in removed_positions
        ] == split_words(row.kept_text)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "too short")]], ids=["no rows", "no windows"]
)
def test_empty_or_too_short_input(spark, rows):
    result = remove_repeated_passages(create_documents_df(spark, rows)).collect()
    assert count_rows_by(
        result, "doc_id", "n_words", "n_removed", "kept_text"
    ) == Counter(brute_force(rows, 13))


@pytest.mark.parametrize(
    "items, width", [(20_000, 80_000), (20_000, 30_000_000), (6, 4_000_000)]
)
def test_merged_sketches_have_no_false_negatives_and_few_false_positives(items, width):
    rng = np.random.default_rng(0)
    sketch = CountMinSketch(2, width)
    fingerprints = rng.integers(0, 2**64, (items, 2), np.uint64)
    partitions = np.array_split(rng.integers(0, items, items), 3)
    slices_by_partition = [
        dict(zip(*sketch.slices(fingerprints[item_ids]))) for item_ids in partitions
    ]
    merged_by_partition = [[] for _ in partitions]
    for slice_id in sorted(set().union(*slices_by_partition)):
        partition_ids = [
            partition_id
            for partition_id, slices in enumerate(slices_by_partition)
            if slice_id in slices
        ]
        merged = merge_slices(
            pa.array(
                [
                    slices_by_partition[partition_id][slice_id]
                    for partition_id in partition_ids
                ]
            )
        )
        for partition_id, merged_slice in zip(partition_ids, merged):
            merged_by_partition[partition_id].append(merged_slice)
    exact_counts = np.bincount(np.concatenate(partitions))
    for item_ids, merged_slices in zip(partitions, merged_by_partition):
        flagged = sketch.seen_twice(fingerprints[item_ids], pa.array(merged_slices))
        assert flagged[exact_counts[item_ids] > 1].all()
        assert flagged[exact_counts[item_ids] == 1].sum() <= 0.05 * np.sum(
            exact_counts[item_ids] == 1
        )

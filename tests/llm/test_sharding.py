import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    count_rows_by,
    with_conflicting_columns,
)
from tickframe.llm import queries
from tickframe.llm.best_fit import best_fit_decreasing
from tickframe.llm.sharding import assign_shards, write_shards


def reference_best_fit(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        if candidate_bins := [items for items in bins if sum(items) + size <= capacity]:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def shard_sizes(rows, group="text"):
    """Return each shard's size in bytes, asserting that no group spans shards and slots are contiguous."""
    assert len(count_rows_by(rows, group, "shard")) == len(count_rows_by(rows, group))
    row_counts = count_rows_by(rows, "shard")
    expected_slots = Counter(
        (*shard, slot) for shard in row_counts for slot in range(row_counts[shard])
    )
    assert count_rows_by(rows, "shard", "slot") == expected_slots
    return [
        sum(row.size for row in rows if row.shard == shard)
        for shard in range(len(row_counts))
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 110), max_size=300))
def test_tree_based_best_fit_matches_linear_scan(sizes):
    bins = {}
    for size, count, bin_id in best_fit_decreasing(Counter(sizes), 100):
        bins.setdefault(bin_id, []).extend([size] * count)
    assert list(bins.values()) == reference_best_fit(sizes, 100)


def test_tree_stays_balanced_with_sorted_inserts():
    placements = best_fit_decreasing(dict.fromkeys(range(1, 10_001), 1), 10_001)
    assert max(placement.bin for placement in placements) + 1 == 5000


def test_fixed_capacity_shards_match_best_fit_and_round_trip(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        f"{i} ".ljust(rng.choice([9, 9, 40, rng.randint(5, 900)])) for i in range(400)
    ]
    texts += texts[:50]
    sharded_df = assign_shards(
        create_documents_df(spark, enumerate(texts)), capacity=1500
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    group_sizes = [(len(text) + 1) * count for text, count in Counter(texts).items()]
    result = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert shard_sizes(result) == list(map(sum, reference_best_fit(group_sizes, 1500)))
    assert count_rows_by(result, "doc_id", "text") == Counter(enumerate(texts))


def test_skewed_group_gets_own_shard_and_others_stay_balanced(spark):
    texts = ["a third of all rows"] * 1000 + [str(i) * (i % 5 + 1) for i in range(2000)]
    skewed_size, *other_sizes = shard_sizes(
        assign_shards(create_documents_df(spark, enumerate(texts)), shards=8).collect()
    )
    assert (
        skewed_size == 20_000
        and len(other_sizes) == 7
        and max(other_sizes) - min(other_sizes) <= 10
    )


def test_assign_shards_handles_edge_cases(spark):
    result = assign_shards(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)), shards=4
    ).collect()
    expected_sizes = Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in EDGE_CASE_ROWS
    )
    assert count_rows_by(result, "doc_id", "size") == expected_sizes
    assert len(shard_sizes(result)) == 4
    assert_conflicting_columns_preserved(result)


def test_query_returns_eight_balanced_shards(spark, sample_dir):
    sizes = shard_sizes(
        queries.balanced_shards(spark, sample_dir).collect(), group="text_crc32"
    )
    assert len(sizes) == 8 and max(sizes) < 1.002 * min(sizes)


def test_empty_input(spark):
    assert assign_shards(create_documents_df(spark, []), shards=8).collect() == []


@pytest.mark.parametrize(
    "limits", [{}, {"shards": 0}, {"capacity": -1}, {"shards": 2, "capacity": 9}]
)
def test_requires_exactly_one_positive_limit(spark, limits):
    with pytest.raises(ValueError):
        assign_shards(create_documents_df(spark, []), **limits)

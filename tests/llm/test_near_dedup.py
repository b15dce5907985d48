import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.helpers import create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    count_rows_by,
    with_conflicting_columns,
    split_words,
)
from tests.llm.graphs import reachable_sets
from tickframe.llm import queries, queries_sql
from tickframe.llm.arrays import sizes_to_offsets
from tickframe.llm.components import connected_components
from tickframe.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tickframe.llm.set_sketch import BASE, estimate_similarity, sketch_sets


def brute_force(rows):
    doc_words = [
        split_words((text or "").encode().lower().decode()) for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in doc_words
    ]

    def is_near_duplicate(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and 4 * overlap >= 3 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    reachable = reachable_sets(
        len(rows),
        [
            pair
            for pair in combinations(range(len(rows)), 2)
            if is_near_duplicate(*pair)
        ],
    )
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, reachable):
        min_doc_id = min(
            {rows[member][0] for member in component} - {None}, default=None
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def assert_matches_brute_force(spark, rows, settings):
    result = find_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows)), settings
    ).collect()
    assert Counter(map(tuple, result)) == Counter(brute_force(rows))
    return {row.doc_id: row.component_id for row in result}


def test_query_matches_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        run_sql(sample_dir, queries_sql.SHINGLE_COMPONENTS),
    )


def test_edge_cases_and_similarity_threshold_boundary(spark):
    at_threshold = split_words(generate_text("at", 104))
    below_threshold = split_words(generate_text("below", 104))
    boundary_rows = [
        (20, " ".join(at_threshold)),
        (21, " ".join(at_threshold[:79])),
        (22, " ".join(below_threshold)),
        (23, " ".join(below_threshold[:78])),
    ]
    short_rows = [(24, "one one"), (25, "É"), (26, "é"), (27, "again " * 5)]
    components = assert_matches_brute_force(
        spark, [*EDGE_CASE_ROWS, *boundary_rows, *short_rows], SimilaritySettings()
    )
    assert [components[doc_id] for doc_id in (3, 5, 21, 23, 24, 26, 27)] == [
        3,
        4,
        20,
        23,
        24,
        26,
        11,
    ]


def test_clusters_and_chains_larger_than_tile_match_brute_force(spark):
    rng = random.Random(1)
    base_words = split_words(generate_text("crowd", 120))
    chain_words = split_words(generate_text("chain", 700))

    def mutate_text(num_edits):
        edit_positions = set(rng.sample(range(len(base_words)), num_edits))
        return " ".join(
            str(rng.random()) if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    cluster = [mutate_text(num_edits) for num_edits in [1] * 40 + [3] * 15 + [5] * 15]
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 560, 14)]
    texts = [*cluster, *(f"{text} more" for text in cluster[-10:]), *chain]
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark, list(enumerate(texts)), SimilaritySettings(tile_rows=20)
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, *[(30, generate_text("thrice", 30))] * 3]
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    result = deduplicated_df.collect()
    assert count_rows_by(result, "doc_id") == Counter(
        zip([1, 2, 3, 4, 6, 7, -9, None, None, 10, 11, 12, 2**62, 30])
    )
    assert_conflicting_columns_preserved(result)


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_connected_components_on_path_and_star_graphs(spark):
    edges = [
        *zip(range(60), range(1, 61)),
        *((199, leaf) for leaf in range(100, 199)),
        (70, 71),
        (71, 70),
        (80, 80),
    ]
    components = dict(
        connected_components(
            create_df(spark, edges, "a long, b long"), links_per_task=25
        ).collect()
    )
    reachable = reachable_sets(200, edges)
    assert set(components) == {node for node in range(200) if len(reachable[node]) > 1}
    assert all(
        {components[member] for member in reachable[node]}
        == {component_id}
        <= reachable[node]
        for node, component_id in components.items()
    )


def test_union_sketch_equals_elementwise_maximum():
    elements = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    first, empty, second = sketch_sets(
        elements, sizes_to_offsets([70_001, 0, 129_999]), 64
    )
    assert not empty.any()
    assert (
        sketch_sets(elements[::-1], sizes_to_offsets([200_000]), 64)[0]
        == np.maximum(first, second)
    ).all()


def test_estimates_match_theoretical_distribution_and_lsh_finds_all_pairs():
    sets = np.random.default_rng(0).integers(0, 2**64, (4000, 80), np.uint64)
    left, right = (
        sketch_sets(subsets.ravel(), sizes_to_offsets([70] * 4000), 128)
        for subsets in (sets[:, :70], sets[:, 10:])
    )
    estimates = estimate_similarity(
        (left > right).mean(axis=1), (left < right).mean(axis=1), 70, 70
    )
    assert estimates.mean() == pytest.approx(0.75, abs=0.003)
    assert estimates.std() == pytest.approx(np.sqrt(0.75 * 0.25 / 128), rel=0.05)
    assert (left == right).reshape(-1, 32, 4).all(axis=2).any(axis=1).all()


@pytest.mark.parametrize(
    "above, below, size, other",
    [(0.1, 0.15, 100, 100), (0.3, 0.02, 140, 90), (0.2, 0.2, 5, 9)],
)
def test_similarity_estimate_maximizes_likelihood(above, below, size, other):
    u = size / (size + other)
    v = other / (size + other)
    candidates = np.linspace(0.001, min(u / v, v / u), 20_000, endpoint=False)
    p_above, p_below = (
        -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)
        for x in (u - v * candidates, v - u * candidates)
    )
    log_likelihood = (
        above * np.log(p_above)
        + below * np.log(p_below)
        + (1 - above - below) * np.log(1 - p_above - p_below)
    )
    assert estimate_similarity(above, below, size, other) == pytest.approx(
        candidates[log_likelihood.argmax()], abs=1e-3
    )

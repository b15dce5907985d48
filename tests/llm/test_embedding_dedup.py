from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.helpers import create_df
from tests.llm.corpora import with_conflicting_columns
from tests.llm.graphs import reachable_sets
from tickframe.llm import queries, queries_sql
from tickframe.llm.cover_tree import (
    MAX_LEVEL,
    CoverTree,
    build_tree_layout,
    find_similar_node_pairs,
)
from tickframe.llm.embedding_dedup import (
    VALUES_PER_TREE_GROUP,
    CoverTreeIndex,
    _PivotCells,
)

SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(num_vectors, dim, num_clusters, noise):
    rng = np.random.default_rng(num_vectors)
    points = rng.normal(size=(num_clusters, dim))[
        rng.integers(0, num_clusters, num_vectors)
    ]
    points += noise * rng.normal(size=points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def build_cover_tree(points):
    order, levels = build_tree_layout(points)
    return CoverTree.of(points[order], levels)


POINT_CLOUDS = {
    "circle": generate_clustered_vectors(400, 2, 400, 0),
    "clusters": generate_clustered_vectors(401, 16, 6, 0.25),
    "crowd": generate_clustered_vectors(402, 64, 2, 0.05),
    "copies": generate_clustered_vectors(403, 8, 5, 1e-9),
    "even": generate_clustered_vectors(404, 64, 404, 1),
}


@pytest.mark.parametrize("points", POINT_CLOUDS.values(), ids=POINT_CLOUDS)
def test_levels_satisfy_covering_and_separation_invariants(points):
    order, levels = build_tree_layout(points)
    points = points[order]
    for level in range(1, MAX_LEVEL):
        centres = np.flatnonzero(levels <= level)
        assigned_centres = centres[np.cumsum(levels <= level) - 1]
        assert (
            np.linalg.norm(points - points[assigned_centres], axis=1).max()
            <= 2.001 / 2**level
        )
        parents = np.cumsum(levels < level)[centres]
        sibling_mask = np.triu(parents[:, None] == parents, 1)
        assert (
            np.linalg.norm(points[centres, None] - points[centres], axis=2)[
                sibling_mask
            ]
            > 1.999 / 2**level
        ).all()


@pytest.mark.parametrize("cosine", [-0.2, 0.95, 0.9999])
@pytest.mark.parametrize("points", POINT_CLOUDS.values(), ids=POINT_CLOUDS)
def test_traversal_finds_each_similar_pair_once(points, cosine):
    left = build_cover_tree(points[:150])
    right = build_cover_tree(points[150:])
    match_counts = np.zeros((len(left.points), len(right.points)), int)
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, cosine):
        for left_node, right_node in zip(left_nodes[:, None], right_nodes[:, None]):
            match_counts[
                np.ix_(left.members(left_node), right.members(right_node))
            ] += 1
    assert (match_counts == (left.points @ right.points.T >= cosine)).all()


def test_index_matches_brute_force_and_prunes_distant_tree_pairs(spark):
    points = np.concatenate(
        [
            generate_clustered_vectors(500, 12, 8, 0.22),
            generate_clustered_vectors(250, 12, 1, 0.01),
        ]
    )
    points = np.concatenate([points, points[:20], points[[600] * 200]])
    index = CoverTreeIndex.build(
        create_df(spark, enumerate(points.tolist()), SCHEMA), tree_size=30
    )
    adjacency = (points @ points.T >= 0.95) & ~np.eye(len(points), dtype=bool)
    component_ids = [
        min(nodes) for nodes in reachable_sets(len(points), zip(*np.nonzero(adjacency)))
    ]
    expected = [
        (node, degree, component_ids[node], node == component_ids[node])
        for node, degree in enumerate(adjacency.sum(axis=1))
    ]
    assert sorted(map(tuple, index.duplicates().collect())) == expected
    assert (
        sorted(map(sorted, index.pairs().collect()))
        == np.argwhere(np.triu(adjacency[:750, :750])).tolist()
    )
    num_trees = index.cells.tree_count
    assert (
        sum(len(index.cells.partners(tree, 0.95)) for tree in range(num_trees))
        < num_trees**2
    )


def test_pairs_are_independent_of_tree_group_size_with_empty_trees(spark):
    points = generate_clustered_vectors(40, 3, 4, 0.2)
    index = CoverTreeIndex.build(
        create_df(spark, enumerate(points.tolist()), SCHEMA), tree_size=1
    )
    assert index.points.select("tree").distinct().count() < index.cells.tree_count
    expected = np.argwhere(np.triu(points @ points.T >= 0.95, 1)).tolist()
    for group_size in (1, 7, 100):
        assert (
            sorted(map(sorted, replace(index, grove_size=group_size).pairs().collect()))
            == expected
        )


@pytest.mark.parametrize(
    "trees, length, size", [(1, 64, 1), (40, 64, 10), (10**6, 64, 32), (10**6, 4096, 1)]
)
def test_tree_group_size_scales_with_input_up_to_task_limit(trees, length, size):
    cells = _PivotCells(pa.table({"length": [length], "trees": [trees]}), {})
    assert cells.grove_size(4096, cores=8) == size
    assert size == 1 or size * 4096 * length <= VALUES_PER_TREE_GROUP


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    collinear_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [2.0, 2.0]),
        (21, [1e300] * 2),
        (22, [1e-320] * 2),
    ]
    other_rows = [
        (30, [1.0, 1.0, 0.0]),
        (31, [1.0, 1.1, 0.0]),
        (32, [-1.0, -1.0]),
        (None, [5.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark,
            [*enumerate(invalid_vectors * 2), *collinear_rows, *other_rows],
            SCHEMA,
        )
    )
    assert Counter(
        map(tuple, CoverTreeIndex.build(vectors_df).duplicates().collect())
    ) == Counter(
        [
            *((vec_id, 0, vec_id, True) for vec_id in (*range(12), 32, None)),
            *((vec_id, 4, 20, vec_id == 20) for vec_id, _ in collinear_rows),
            *((vec_id, 1, 30, vec_id == 30) for vec_id in (30, 31)),
        ]
    )


def test_cosine_threshold_is_inclusive():
    left = build_cover_tree(np.array([[1.0, 0, 0, 0]]))
    right = build_cover_tree(np.full((1, 4), 0.5))
    assert list(find_similar_node_pairs(left, right, 0.5)) and not list(
        find_similar_node_pairs(left, right, np.nextafter(0.5, 1))
    )


def test_query_matches_reference_sql(spark, tmp_path):
    rows = enumerate(
        [*generate_clustered_vectors(300, 16, 20, 0.2).tolist(), None, [0.0] * 16]
    )
    create_df(spark, rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_same_rows(
        queries.embedding_duplicates(spark, tmp_path),
        run_sql(tmp_path, queries_sql.COSINE_COMPONENTS),
    )


def test_handles_empty_input(spark):
    assert (
        CoverTreeIndex.build(create_df(spark, [], SCHEMA)).duplicates().collect() == []
    )

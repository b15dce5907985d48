"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Identical vectors are deduplicated into one point. Points are partitioned into cells around well-separated pivots, and
each cell is split into cover trees of bounded size. Two trees are compared only if the covering radii of their cells
allow a match. Trees are shuffled in groups (the ``grove`` column), and one task runs all comparisons between two
groups, so a vector is shuffled once per candidate group rather than once per candidate tree.

Pruning depends on the data. Clustered vectors, or ones of low intrinsic dimension, need few comparisons. No exact
metric index can prune vectors spread uniformly over many dimensions: all tree pairs are then compared, and the cost
is that of blocked matrix multiplication, quadratic but distributed across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    exists,
    forall,
    greatest,
    least,
    lit,
    pmod,
    reverse,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import FloatType, StructType

from tickframe.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets
from tickframe.llm.components import (
    connected_components,
    get_min_component_ids,
    union_sets,
)
from tickframe.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    build_tree_layout,
    find_similar_node_pairs,
)
from tickframe.llm.frames import AliasedFrame
from tickframe.llm.workers import configure_workers
from tickframe.storage import materialize

MAX_PIVOTS = 4096
MAX_SAMPLE_VALUES = 4_000_000
SAMPLE_PER_PIVOT = 16
VALUES_PER_TREE_GROUP = 8 << 20
TREES_PER_GROUP = 32


@dataclass(frozen=True)
class CoverTreeIndex:
    """Materialized cover trees over a table of ``vec_id, embedding``, reusable across similarity thresholds.

    A vector that is null, empty or zero, or has a null or non-finite component, is not indexed and matches nothing.
    Vectors of different dimensions never match. Duplicate rows count as separate vectors that match each other.
    Rows with a null id are matched normally. Other columns are ignored, and empty input produces no rows.
    """

    rows: DataFrame
    points: DataFrame
    cells: _PivotCells
    grove_size: int

    @classmethod
    def build(cls, vectors: DataFrame, tree_size: int = 4096) -> CoverTreeIndex:
        """Index every vector. Pivots come from a sample of up to ``MAX_SAMPLE_VALUES`` values and only affect speed."""
        configure_workers(vectors.sparkSession)
        rows = _with_digests(vectors)
        grouped = rows.filter("digest IS NOT NULL").groupBy("digest", "vector")
        distinct = materialize(
            grouped.agg(
                F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
            ),
            "vectors",
        )
        pivots = _choose_pivots(distinct, tree_size)
        with_cells = _assign_cells(distinct, pivots)
        cells = _PivotCells.measure(with_cells, pivots, tree_size)
        assigned = with_cells.join(
            broadcast(vectors.sparkSession.createDataFrame(cells.table)),
            ["length", "pivot"],
        )
        tree_id = col("first_tree") + pmod(xxhash64("digest"), col("trees"))
        assigned = assigned.select(*distinct.columns, tree_id.alias("tree"))
        schema = StructType(
            [*assigned.schema, *StructType.fromDDL("node long, level byte")]
        )
        points = materialize(
            assigned.groupBy("tree").applyInArrow(_build_tree, schema), "cover-trees"
        )
        return cls(
            rows,
            points,
            cells,
            cells.grove_size(
                tree_size, rows.sparkSession.sparkContext.defaultParallelism
            ),
        )

    def duplicates(self, cosine: float = 0.95) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

        ``n_links`` counts the other rows it matches, and ``component_id`` is the minimum id in its connected component.
        The threshold is inclusive. A row with a null id is kept only if every id in its component is null.
        """
        counts = materialize(
            self._traverse(cosine, _count_edges, "node long, links long, root long"),
            "link-counts",
        )
        components = connected_components(
            counts.select(col("node").alias("a"), col("root").alias("b"))
        )
        with_counts = self.points.join(
            counts.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        summary = with_counts.join(
            get_min_component_ids(self.points, components), "node", "left"
        ).select(
            "digest",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "least_id").alias("component_id"),
        )
        component_id = coalesce("component_id", "vec_id")
        return self.rows.join(
            materialize(summary, "link-summary"), "digest", "left"
        ).select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )

    def pairs(self, cosine: float = 0.95) -> DataFrame:
        """Return each matching pair of distinct vectors once, as ``vec_id, other_id``, using each vector's minimum id.

        A cluster of near-duplicates has quadratically many pairs. ``duplicates`` counts them without listing them.
        """
        return self._traverse(cosine, _list_edges, "vec_id long, other_id long")

    def _traverse(
        self, cosine: float, process_pair: Callable[[_TreePair], pa.Table], schema: str
    ) -> DataFrame:
        if not -1 <= cosine <= 1:
            raise ValueError("a cosine lies between -1 and 1")
        groups = _TreeGroups(self.cells, self.grove_size, cosine)

        def compare_groups(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            points = pa.Table.from_batches(batches).sort_by("node")
            for pair in groups.meetings(
                points, *(group_id.as_py() for group_id in key)
            ):
                yield from process_pair(pair).to_batches()

        group_pairs = self.points.sparkSession.range(groups.count).mapInArrow(
            lambda batches: (
                groups.partners(group_id)
                for batch in batches
                for group_id in batch["id"].to_numpy()
            ),
            "grove long, partner long",
        )
        group_id = call_function("div", col("tree"), lit(groups.size))
        # Force a sort-merge join: group pairs grow quadratically with the table, which the planner's estimate misses.
        joined = (
            self.points.drop("digest")
            .withColumn("grove", group_id)
            .join(group_pairs.hint("merge"), "grove")
        )
        joined = joined.withColumns(
            {"low": least("grove", "partner"), "high": greatest("grove", "partner")}
        )
        return (
            joined.drop("grove", "partner")
            .groupBy("low", "high")
            .applyInArrow(compare_groups, schema)
        )


@dataclass(frozen=True)
class _PivotCells:
    """Cell metadata: one row per pivot in use, with its covering radius and its range of tree ids."""

    table: pa.Table
    pivots: dict[int, np.ndarray]

    @classmethod
    def measure(
        cls, with_cells: DataFrame, pivots: dict[int, np.ndarray], tree_size: int
    ) -> _PivotCells:
        tree_count = ceil(F.count("*") / tree_size).alias("trees")
        table = (
            with_cells.groupBy("length", "pivot")
            .agg(F.max("distance").alias("radius"), tree_count)
            .toArrow()
        )
        table = table.sort_by([("length", "ascending"), ("pivot", "ascending")])
        return cls(
            table.append_column(
                "first_tree", pa.array(sizes_to_offsets(table["trees"].to_numpy())[:-1])
            ),
            pivots,
        )

    @property
    def tree_count(self) -> int:
        return int(self.table["trees"].to_numpy().sum())

    def grove_size(self, tree_size: int, cores: int) -> int:
        """Return the largest tree group size that fits in task memory and leaves about one group pair per core."""
        limit = min(
            VALUES_PER_TREE_GROUP
            // (tree_size * (pc.max(self.table["length"]).as_py() or 1)),
            TREES_PER_GROUP,
        )
        return max(min(limit, math.ceil(self.tree_count / math.sqrt(2 * cores))), 1)

    def partners(
        self, tree_id: int, cosine: float, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the tree ids in ``[start, end)`` whose cells are close enough to this tree's to contain a match."""
        dims, pivot_ids, radii, tree_counts, first_tree = (
            column.to_numpy() for column in self.table.columns
        )
        cell = np.searchsorted(first_tree, tree_id, side="right") - 1
        starts = first_tree.clip(start, end)
        ends = (first_tree + tree_counts).clip(start, end)
        eligible = np.flatnonzero((dims == dims[cell]) & (starts < ends))
        centres = _get_pivots(self.pivots, dims[cell])
        gaps = np.linalg.norm(
            centres[pivot_ids[eligible]] - centres[pivot_ids[cell]], axis=1
        ) - (radii[eligible] + radii[cell])
        candidates = eligible[gaps <= np.sqrt(2 - 2 * cosine) + TOLERANCE]
        return concat_ranges(starts[candidates], ends[candidates] - starts[candidates])


@dataclass(frozen=True)
class _TreeGroups:
    """Groups of ``size`` trees with consecutive ids, so that trees from the same cell stay co-located."""

    cells: _PivotCells
    size: int
    cosine: float

    @property
    def count(self) -> int:
        return math.ceil(self.cells.tree_count / self.size)

    def partners(self, group_id: int) -> pa.RecordBatch:
        """Return the groups, including this one, that contain a candidate tree for any of this group's trees."""
        trees = range(
            group_id * self.size, min((group_id + 1) * self.size, self.cells.tree_count)
        )
        candidates = np.unique(
            np.concatenate([self.cells.partners(tree, self.cosine) for tree in trees])
            // self.size
        )
        return pa.record_batch(
            {"grove": np.full(len(candidates), group_id), "partner": candidates}
        )

    def meetings(self, points: pa.Table, low: int, high: int) -> Iterator[_TreePair]:
        """Yield each candidate tree pair across two groups, or within one, once. Expects ``points`` in node order."""
        tree_ids = points["tree"].to_numpy()
        trees = {
            tree_ids[start]: _UnpackedTree(points[start:end])
            for start, end in pairwise(run_offsets(tree_ids))
        }
        for left in (tree_id for tree_id in trees if tree_id // self.size == low):
            candidates = self.cells.partners(
                left, self.cosine, max(left, high * self.size), (high + 1) * self.size
            )
            yield from (
                _TreePair(trees[left], trees[right], self.cosine)
                for right in candidates
                if right in trees
            )


class _UnpackedTree:
    """A stored tree, deserialized once per task and reused for all its comparisons."""

    def __init__(self, points: pa.Table) -> None:
        self.points = points.select(["node", "copies", "least_id"])
        self.cover = CoverTree.of(
            _normalize_vectors(points["vector"]), points["level"].to_numpy()
        )


class _TreePair:
    """Two trees to compare, or one tree paired with itself. Indices refer to the trees' concatenated points."""

    def __init__(
        self, left: _UnpackedTree, right: _UnpackedTree, cosine: float
    ) -> None:
        self.is_single = left is right
        self.points = (
            left.points
            if self.is_single
            else pa.concat_tables([left.points, right.points])
        )
        self.left, self.right = left.cover, right.cover
        self.right_origin = 0 if self.is_single else len(left.points)
        self.linked = find_similar_node_pairs(self.left, self.right, cosine)


def _count_edges(pair: _TreePair) -> pa.Table:
    """Return each matched point's union-find root and matching row count in this pair, excluding its own copies."""
    copies = pair.points["copies"].to_numpy()
    row_offsets = sizes_to_offsets(copies)
    deltas = np.zeros(len(copies) + 1, np.int64)
    roots = np.arange(len(copies))
    for a, b in pair.linked:
        left = pair.left.starts[a], pair.left.sizes[a]
        right = pair.right.starts[b] + pair.right_origin, pair.right.sizes[b]
        for (start, size), (other_start, other_size) in [(left, right), (right, left)][
            : 1 if pair.is_single else 2
        ]:
            match_counts = (
                row_offsets[other_start + other_size] - row_offsets[other_start]
            )
            np.add.at(deltas, start, match_counts)
            np.subtract.at(deltas, start + size, match_counts)
            union_sets(
                roots, np.repeat(start, size - 1), concat_ranges(start + 1, size - 1)
            )
        union_sets(roots, left[0], right[0])
        self_matches = concat_ranges(*(part[left[0] == right[0]] for part in left))
        deltas[self_matches] -= copies[self_matches]
        deltas[self_matches + 1] += copies[self_matches]
    nodes = pair.points["node"].to_numpy()
    edge_counts = np.cumsum(deltas)[:-1]
    return pa.table({"node": nodes, "links": edge_counts, "root": nodes[roots]}).filter(
        edge_counts > 0
    )


def _list_edges(pair: _TreePair) -> pa.Table:
    edges = [np.zeros((2, 0), np.int64)]
    for a, b in pair.linked:
        right_nodes = np.repeat(b, pair.left.sizes[a])
        left_indices = np.repeat(pair.left.members(a), pair.right.sizes[right_nodes])
        right_indices = pair.right.members(right_nodes) + pair.right_origin
        edges.append(
            np.stack([left_indices, right_indices])[:, left_indices < right_indices]
        )
    return pa.table(
        [pair.points["least_id"].take(indices) for indices in np.hstack(edges)],
        ["vec_id", "other_id"],
    )


def _with_digests(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id, vector, digest``. Identical vectors share a digest, and invalid vectors get a null one."""
    aliased = AliasedFrame.of(vectors)
    is_single_precision = (
        aliased.rows.schema[aliased.private("embedding")].dataType.elementType
        == FloatType()
    )
    vector = aliased["embedding"].cast(
        "array<float>" if is_single_precision else "array<double>"
    )
    is_valid = forall(vector, lambda value: F.abs(value) < float("inf")) & exists(
        vector, lambda value: value != 0
    )
    digest = struct(
        xxhash64(vector).alias("front"), xxhash64(lit(1), reverse(vector)).alias("back")
    )
    vec_id = aliased["vec_id"].cast("long").alias("vec_id")
    return aliased.rows.select(
        vec_id, vector.alias("vector"), when(is_valid, digest).alias("digest")
    )


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when the components are squared.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _group_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    dims = pc.list_value_length(rows["vector"]).to_numpy()
    return ((int(dim), rows.filter(pa.array(dims == dim))) for dim in np.unique(dims))


def _choose_pivots(distinct: DataFrame, tree_size: int) -> dict[int, np.ndarray]:
    """Choose pivots from a sample by farthest-first traversal, separately for each vector dimension."""
    count, max_dim = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample_size = min(count // (4 * tree_size) + 1, MAX_PIVOTS) * SAMPLE_PER_PIVOT
    sample = (
        distinct.orderBy("digest")
        .select("vector")
        .limit(min(sample_size, MAX_SAMPLE_VALUES // (max_dim or 1)))
    )
    pivots = {}
    for dim, rows in _group_by_dimension(sample.toArrow()):
        unit_vectors = _normalize_vectors(rows["vector"])
        selected = []
        max_similarity = np.full(len(rows), -2.0)
        for _ in range(0, len(rows), SAMPLE_PER_PIVOT):
            selected.append(unit_vectors[max_similarity.argmin()])
            max_similarity = np.maximum(max_similarity, unit_vectors @ selected[-1])
        pivots[dim] = np.stack(selected)
    return pivots


def _get_pivots(pivots: dict[int, np.ndarray], dim: int) -> np.ndarray:
    return pivots[dim] if dim in pivots else np.eye(1, dim)


def _assign_cells(distinct: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    def assign_nearest_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch.slice(start, 1024)
            for batch in batches
            for start in range(0, len(batch), 1024)
        )
        for dim, rows in (
            group
            for sub_batch in sub_batches
            for group in _group_by_dimension(sub_batch)
        ):
            unit_vectors = _normalize_vectors(rows["vector"])
            centres = _get_pivots(pivots, dim)
            nearest = (unit_vectors @ centres.T).argmax(axis=1)
            rows = rows.append_column("pivot", pa.array(nearest))
            yield rows.append_column(
                "distance",
                pa.array(np.linalg.norm(unit_vectors - centres[nearest], axis=1)),
            )

    schema = StructType(
        [*distinct.schema, *StructType.fromDDL("pivot long, distance double")]
    )
    return distinct.mapInArrow(assign_nearest_pivot, schema).withColumn(
        "length", F.size("vector")
    )


def _build_tree(points: pa.Table) -> pa.Table:
    """Order one tree's points depth-first and assign sequential node ids, with the tree id in the high 32 bits."""
    points = points.sort_by("digest")
    order, levels = build_tree_layout(_normalize_vectors(points["vector"]))
    nodes = (points["tree"][0].as_py() << 32) + np.arange(len(points))
    return (
        points.take(order)
        .append_column("node", pa.array(nodes))
        .append_column("level", pa.array(levels))
    )

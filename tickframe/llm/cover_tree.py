"""Cover trees over unit vectors, with a dual-tree traversal that finds all similar pairs between two trees.

All points of a node at level ``l`` lie within ``2 / 2**l`` of its centre, which is one of those points. Its children's
centres are more than half that distance apart, and the first child shares its parent's centre. In depth-first order
every node is a contiguous range of points, so a stored tree only needs the first level at which each point is a centre.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tickframe.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)

# Points closer than this level's radius become leaves of the same node.
MAX_LEVEL = 16
# Margin added to distance bounds to absorb the floating-point error of distances derived from dot products.
TOLERANCE = 1e-6
PAIRS_PER_BATCH = 1 << 17


def build_tree_layout(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth-first order of the points and, in that order, the level at which each becomes a centre."""
    order = np.arange(len(points))
    levels = np.full(len(points), MAX_LEVEL, np.int8)
    levels[0] = 0
    stack = [(0, len(points), 1)]
    while stack:
        start, end, level = stack.pop()
        centre_ids = _build_greedy_net(points[order[start:end]], 2 / 2**level)
        by_centre = np.argsort(centre_ids, kind="stable")
        order[start:end] = order[start:end][by_centre]
        offsets = start + run_offsets(centre_ids[by_centre])
        levels[offsets[1:-1]] = level
        if level + 1 < MAX_LEVEL:
            stack += [
                (offsets[child], offsets[child + 1], level + 1)
                for child in np.flatnonzero(np.diff(offsets) > 1)
            ]
    return order, levels


def _build_greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first existing centre within ``radius``, or make it a new centre."""
    centre_ids = np.full(len(points), -1)
    while len(unassigned := np.flatnonzero(centre_ids < 0)):
        candidates = unassigned[:64]
        within_radius = points[candidates] @ points[unassigned].T >= 1 - radius**2 / 2
        for candidate, mask in zip(candidates, within_radius):
            if centre_ids[candidate] < 0:
                covered = unassigned[mask]
                centre_ids[covered[centre_ids[covered] < 0]] = centre_ids[candidate] = (
                    candidate
                )
    return centre_ids


@dataclass(frozen=True)
class CoverTree:
    """A cover tree with nodes in breadth-first order. A leaf holds one point and is treated as its own only child."""

    points: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    child_counts: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, levels: np.ndarray) -> CoverTree:
        """Build a tree from points in ``build_tree_layout`` order.

        A node's radius is the distance from its centre to its farthest point.
        """
        starts = np.array([0])
        sizes = np.array([len(points)])
        node_count = 0
        layers = []
        while len(starts):
            inner = sizes > 1
            members = concat_ranges(starts[inner], sizes[inner])
            offsets = sizes_to_offsets(sizes[inner])
            radii = np.zeros(len(starts))
            distances = np.linalg.norm(
                points[members]
                - points[starts[inner][offsets_to_segment_ids(offsets)]],
                axis=1,
            )
            radii[inner] = np.maximum.reduceat(distances, offsets[:-1])
            child_starts = np.flatnonzero(levels[members] <= len(layers) + 1)
            child_offsets = np.searchsorted(child_starts, offsets)
            first_children = node_count + np.arange(len(starts))
            child_counts = np.ones(len(starts), int)
            node_count += len(starts)
            first_children[inner], child_counts[inner] = node_count + child_offsets[
                :-1
            ], np.diff(child_offsets)
            layers.append((starts, sizes, radii, first_children, child_counts))
            starts = members[child_starts]
            sizes = np.diff(child_starts, append=len(members))
        return cls(points, *map(np.concatenate, zip(*layers)))

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_children[nodes], self.child_counts[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.starts[nodes], self.sizes[nodes])


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs in which every pair of points has a cosine similarity of at least ``cosine``.

    Each matching pair of points is covered exactly once. Nodes whose bounding balls are too far apart are pruned,
    and nodes that match entirely are yielded without being expanded, so a cluster of near-duplicates needs few
    comparisons. Sets of nodes are compared with a single matrix product.
    """
    max_distance = np.sqrt(2 - 2 * cosine)
    stack = [(np.array([0]), np.array([0]))]
    while stack:
        left_nodes, right_nodes = stack.pop()
        a, b, dots = _find_candidate_pairs(
            left, left_nodes, right, right_nodes, max_distance
        )
        are_leaves = (left.sizes[a] == 1) & (right.sizes[b] == 1)
        upper_bound = (
            np.sqrt(np.maximum(2 - 2 * dots, 0)) + left.radii[a] + right.radii[b]
        )
        matched = np.where(
            are_leaves, dots >= cosine, upper_bound + TOLERANCE <= max_distance
        )
        if matched.any():
            yield a[matched], b[matched]
        to_expand = ~matched & ~are_leaves
        if to_expand.any():
            a, b = a[to_expand], b[to_expand]
            by_left = left.sizes[a] >= right.sizes[b]
            stack += [
                (left.children(x), right.children(y))
                for x, y in _group_pairs_by_node(a[by_left], b[by_left])
            ]
            stack += [
                (left.children(x), right.children(y))
                for y, x in _group_pairs_by_node(b[~by_left], a[~by_left])
            ]


def _find_candidate_pairs(
    left: CoverTree,
    left_nodes: np.ndarray,
    right: CoverTree,
    right_nodes: np.ndarray,
    max_distance: float,
) -> Iterator[np.ndarray]:
    """Return the node pairs that cannot be pruned by covering radius, and the dot products of their centres."""
    centres = right.points[right.starts[right_nodes]].T
    cutoffs = right.radii[right_nodes] + max_distance + TOLERANCE
    batch_size = max(PAIRS_PER_BATCH // len(right_nodes), 1)
    candidates = []
    for start in range(0, len(left_nodes), batch_size):
        nodes = left_nodes[start : start + batch_size]
        dots = left.points[left.starts[nodes]] @ centres
        hits = np.flatnonzero(
            dots >= 1 - np.square(left.radii[nodes, None] + cutoffs) / 2
        )
        candidates.append(
            (
                nodes[hits // len(right_nodes)],
                right_nodes[hits % len(right_nodes)],
                dots.ravel()[hits],
            )
        )
    return map(np.concatenate, zip(*candidates))


def _group_pairs_by_node(
    nodes: np.ndarray, neighbours: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    order = np.argsort(nodes)
    offsets = run_offsets(nodes[order])
    return zip(
        nodes[order[offsets[:-1], None]], np.split(neighbours[order], offsets[1:-1])
    )

"""Best-fit-decreasing bin packing over a histogram of item sizes, with the open bins in an AVL tree."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of ``count`` items of the same size to one bin."""

    size: int
    count: int
    bin: int


def best_fit_decreasing(
    size_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign each item, largest first, to the fullest bin it fits in. ``size_counts`` maps sizes to item counts.

    A bin remains the best fit for a size until that size no longer fits, so equal-sized items are placed in batches
    and runtime scales with the number of sizes and bins, not items. An item above the capacity gets its own bin.
    """
    open_bins, num_bins = None, 0
    for size in sorted(size_counts, reverse=True):
        remaining = size_counts[size]
        while remaining:
            open_bins, best_fit = _pop_best_fit(open_bins, size)
            free_space, bin_id = best_fit or (max(capacity, size), num_bins)
            num_bins = max(num_bins, bin_id + 1)
            count = min(remaining, free_space // size)
            yield Placement(size, count, bin_id)
            remaining -= count
            if free_space > count * size:
                open_bins = _insert(open_bins, (free_space - count * size, bin_id))


class _AvlNode(NamedTuple):
    left: _AvlNode | None
    key: tuple[int, int]
    right: _AvlNode | None
    height: int


def _insert(tree: _AvlNode | None, key: tuple[int, int]) -> _AvlNode:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_best_fit(
    tree: _AvlNode | None, size: int
) -> tuple[_AvlNode | None, tuple[int, int] | None]:
    """Remove the smallest key ``(free_space, bin_id)`` that can hold ``size``. Return the updated tree and that key."""
    if tree is None:
        return None, None
    if tree.key[0] < size:
        right, best_fit = _pop_best_fit(tree.right, size)
        return (_rebalance(tree.left, tree.key, right) if best_fit else tree), best_fit
    left, best_fit = _pop_best_fit(tree.left, size)
    if best_fit:
        return _rebalance(left, tree.key, tree.right), best_fit
    right, successor = _pop_best_fit(tree.right, size)
    return (_rebalance(left, successor, right) if successor else left), tree.key


def _rebalance(
    left: _AvlNode | None, key: tuple[int, int], right: _AvlNode | None
) -> _AvlNode:
    """Join two subtrees whose heights differ by at most two, rotating if the difference is two."""
    if _height(left) > _height(right) + 1:
        inner = left.right
        if _height(left.left) >= _height(inner):
            return _make_node(left.left, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(left.left, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner = right.left
        if _height(right.right) >= _height(inner):
            return _make_node(_make_node(left, key, inner), right.key, right.right)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, right.right),
        )
    return _make_node(left, key, right)


def _make_node(
    left: _AvlNode | None, key: tuple[int, int], right: _AvlNode | None
) -> _AvlNode:
    return _AvlNode(left, key, right, 1 + max(_height(left), _height(right)))


def _height(tree: _AvlNode | None) -> int:
    return tree.height if tree else 0

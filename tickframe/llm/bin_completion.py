"""Bin completion (Korf, 2002): branch and bound over whole bins rather than single items.

Each step completes the bin of the largest remaining item, trying only undominated completions, fullest first.
A branch is pruned once it has wasted too much space to beat the incumbent, which starts as the best-fit-decreasing
packing. Items of equal size are interchangeable, so the search works on a histogram of sizes.

A search over thousands of bins never backtracks to its early choices. So the emptiest bins of a large incumbent are
repacked first, in progressively larger subsets, and each improved packing becomes the incumbent of the next search.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain

import numpy as np

from tickframe.llm.best_fit import best_fit_decreasing

MIN_UNDERFILLED_BINS = 8
DONORS_PER_UNDERFILLED_BIN = 3


def pack_sizes(
    size_counts: Mapping[int, int], capacity: int, step_budget: int
) -> list[Sequence[int]]:
    """Return the item sizes in each bin. The packing is never worse than best fit, and optimal if ``step_budget`` suffices."""
    best_fit = defaultdict(list)
    for size, count, bin_id in best_fit_decreasing(size_counts, capacity):
        best_fit[bin_id] += [size] * count
    incumbent = list(best_fit.values())
    lower_bound = bin_count_lower_bound(size_counts, capacity)
    num_underfilled = MIN_UNDERFILLED_BINS
    while len(incumbent) > max(
        lower_bound, num_underfilled * (1 + DONORS_PER_UNDERFILLED_BIN)
    ):
        bins_to_repack, fixed_bins = _select_bins_to_repack(incumbent, num_underfilled)
        incumbent = fixed_bins + _repack_bins(
            bins_to_repack, capacity, step_budget // 4
        )
        num_underfilled *= 2
    return _repack_bins(incumbent, capacity, step_budget)


def _select_bins_to_repack(
    bins: list[Sequence[int]], num_underfilled: int
) -> tuple[list[Sequence[int]], list[Sequence[int]]]:
    """Split off the ``num_underfilled`` emptiest bins, plus a sample of donor bins whose small items can fill them."""
    bins = sorted(bins, key=sum)
    donors = [
        index for index in range(num_underfilled, len(bins)) if len(bins[index]) > 2
    ]
    selected = {
        *range(num_underfilled),
        *donors[
            :: max(len(donors) // (num_underfilled * DONORS_PER_UNDERFILLED_BIN), 1)
        ],
    }
    return [bins[index] for index in sorted(selected)], [
        items for index, items in enumerate(bins) if index not in selected
    ]


def _repack_bins(
    incumbent: list[Sequence[int]], capacity: int, step_budget: int
) -> list[Sequence[int]]:
    """Repack the items into fewer bins until the lower bound is reached or the step budget is exhausted."""
    size_counts = Counter(chain.from_iterable(incumbent))
    total_size = sum(map(sum, incumbent))
    lower_bound = bin_count_lower_bound(size_counts, capacity)
    while len(incumbent) > lower_bound:
        search = _BinCompletionSearch(size_counts, capacity, step_budget)
        improved = search.wasting_at_most((len(incumbent) - 1) * capacity - total_size)
        if improved is None:
            break
        incumbent, step_budget = improved, search.effort
    return incumbent


def bin_count_lower_bound(size_counts: Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total item size plus the unfillable space beside large items."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(size_counts)] = list(size_counts.values())
    return -(
        -(int(counts @ np.arange(capacity + 1)) + _unavoidable_waste(counts))
        // capacity
    )


def _unavoidable_waste(counts: np.ndarray) -> int:
    """Return a lower bound on waste: items over half a bin need a bin each, and a gap only fits items up to its size."""
    gaps = np.arange(len(counts) // 2)
    return int(
        np.cumsum(gaps * (counts[::-1][: len(gaps)] - counts[: len(gaps)])).max()
    )


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class _BinCompletionSearch:
    """State of one depth-first search. ``stock`` is a bitset of the sizes that still have unpacked items."""

    def __init__(
        self, size_counts: Mapping[int, int], capacity: int, step_budget: int
    ) -> None:
        self.capacity, self.effort = capacity, step_budget
        self.counts = np.array(
            [size_counts.get(size, 0) for size in range(capacity + 1)], np.int64
        )
        self.stock = sum(1 << size for size, count in size_counts.items() if count)

    def wasting_at_most(self, waste_budget: int) -> list[Sequence[int]] | None:
        bins: list[Sequence[int]] = []
        branches = [self._fillings(waste_budget)]
        while branches and self.effort > 0:
            completion = next(branches[-1], None)
            if completion is None:
                branches.pop()
                waste_budget += self.capacity - sum(bins.pop()) if bins else 0
                continue
            bins.append(completion)
            if not self.stock:
                return bins
            waste_budget -= self.capacity - sum(completion)
            branches.append(self._fillings(waste_budget))
        return None

    def _fillings(self, waste_budget: int) -> Iterator[Sequence[int]]:
        """Yield undominated completions for the largest item. Yielded items stay reserved until the generator resumes."""
        if _unavoidable_waste(self.counts) > waste_budget:
            return
        largest = self.stock.bit_length() - 1
        free_space = self.capacity - largest
        self._take(largest)
        if self.stock >> free_space & 1:
            # An item that fills the bin exactly dominates every other completion.
            self._take(free_space)
            yield largest, free_space
            self._restore(free_space)
        else:
            for waste in range(min(waste_budget, free_space) + 1):
                for subset in self._summing_to(free_space - waste):
                    if not self._is_dominated(subset, waste):
                        yield largest, *subset
        self._restore(largest)

    def _summing_to(self, total: int) -> Iterator[tuple[int, ...]]:
        """Yield subsets that sum to ``total``. Fewer, evenly sized items come first, to save small items for later bins."""
        if not total:
            yield ()
        elif self._can_make(total):
            for count in range(1, total // _lowest_bit(self.stock) + 1):
                yield from self._choose(count, total, total)

    def _can_make(self, total: int) -> bool:
        subset_sums = 1
        sizes = self.stock & (2 << total) - 1
        while sizes and not subset_sums >> total & 1 and self.effort > 0:
            self.effort -= 1
            size = _lowest_bit(sizes)
            sizes ^= 1 << size
            for _ in range(min(self.counts[size], total // size)):
                subset_sums |= subset_sums << size
            subset_sums &= (2 << total) - 1
            if sizes >> total - size & 1 or sizes >> total:
                return True
        return bool(subset_sums >> total)

    def _choose(
        self, count: int, total: int, max_size: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield subsets of exactly ``count`` items up to ``max_size`` that sum to ``total``, each in descending order."""
        self.effort -= 1
        low = -(-total // count)
        high = min(max_size, total - _lowest_bit(self.stock) * (count - 1))
        candidates = (self.stock & (2 << high) - 1) >> low << low if high >= low else 0
        while candidates and self.effort > 0:
            size = _lowest_bit(candidates)
            candidates ^= 1 << size
            if count == 2 and not self.stock >> total - size & 1:
                continue
            self._take(size)
            for rest in (
                self._choose(count - 1, total - size, size) if count > 1 else [()]
            ):
                yield size, *rest
            self._restore(size)

    def _is_dominated(self, subset: Sequence[int], waste: int) -> bool:
        """Return whether one unpacked item could be added, or replace items in ``subset``, without increasing waste."""
        subset_sums = 0
        dominating_sizes = (2 << waste) - 1
        for size in subset:
            dominating_sizes |= ((1 << waste) - 1) << size + 1
            for extra in range(waste + 1):
                dominating_sizes |= subset_sums << size + extra
            subset_sums |= subset_sums << size | 1 << size
        return bool(dominating_sizes & self.stock)

    def _take(self, size: int) -> None:
        self.counts[size] -= 1
        if not self.counts[size]:
            self.stock ^= 1 << size

    def _restore(self, size: int) -> None:
        self.counts[size] += 1
        self.stock |= 1 << size

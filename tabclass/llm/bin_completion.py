"""Bin packing for a single shard of lengths, using bin completion (Korf, 2002).

The branch-and-bound search fills one bin at a time, starting with the largest remaining item. It tries
only undominated completions, fullest first, and prunes a branch once its wasted space rules out a
packing with fewer bins than the incumbent. Best-fit decreasing provides the initial incumbent, and
completes the deepest branch if the search stops early.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

Bin = list[int]


def best_fit(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack with best-fit decreasing: put each item, largest first, into the fullest bin it fits in."""
    bins: list[Bin] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        pos = bisect_left(bins_by_free_space, (size, 0))
        free_space, bin_idx = (
            bins_by_free_space.pop(pos)
            if pos < len(bins_by_free_space)
            else (capacity, len(bins))
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(size)
        insort(bins_by_free_space, (free_space - size, bin_idx))
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total size plus unavoidable waste in bins with large items."""
    sorted_sizes = sorted(sizes)
    n_small = bisect_right(sorted_sizes, capacity // 2)
    waste = carry = small_idx = 0
    for size in reversed(sorted_sizes[n_small:]):
        free_space = capacity - size
        while small_idx < n_small and sorted_sizes[small_idx] <= free_space:
            carry += sorted_sizes[small_idx]
            small_idx += 1
        waste += max(0, free_space - carry)
        carry = max(0, carry - free_space)
    return -(-(sum(sorted_sizes) + waste) // capacity)


def pack_with_bin_completion(
    sizes: Sequence[int], capacity: int, max_steps: int
) -> list[Bin]:
    """Pack all ``sizes``, never using more bins than best-fit decreasing.

    The result is optimal unless the search exhausts ``max_steps`` or the per-bin limit of ``max_steps // 20``.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.steps_per_bin = max_steps // 20
        self.remaining = sorted(sizes)

    def run(self) -> list[Bin]:
        capacity = self.capacity
        total_size = sum(self.remaining)
        incumbent = best_fit(self.remaining, capacity)
        min_bins = lower_bound(self.remaining, capacity)
        bins: list[Bin] = []
        branch_stack: list[Iterator[Bin]] = []
        waste, max_depth_seen = 0, -1
        while len(incumbent) > min_bins:
            waste_budget = (len(incumbent) - 1) * capacity - total_size - waste
            if len(branch_stack) == len(bins):
                branch_stack.append(self.fillings(waste_budget))
            completion = next(branch_stack[-1], None)
            if completion is not None and capacity - sum(completion) <= waste_budget:
                bins.append(completion)
                waste += capacity - sum(completion)
                for size in completion:
                    del self.remaining[bisect_left(self.remaining, size)]
                continue

            if len(bins) > max_depth_seen or not self.remaining:
                max_depth_seen = max(max_depth_seen, len(bins))
                self.steps_left -= len(self.remaining)
                incumbent = min(
                    incumbent, bins + best_fit(self.remaining, capacity), key=len
                )
            if not bins or self.steps_left <= 0:
                break
            branch_stack.pop()
            waste -= capacity - sum(bins[-1])
            for size in bins.pop():
                insort(self.remaining, size)
        return incumbent

    def fillings(self, waste_budget: int) -> Iterator[Bin]:
        """Yield undominated completions of the largest item's bin within ``waste_budget``, fullest first."""
        if not self.remaining:
            return
        largest, partial_bins = self.remaining[-1], []
        for subset, free_space in self.subsets(self.capacity - largest):
            if free_space <= waste_budget and not self.is_dominated(subset, free_space):
                if free_space:
                    partial_bins.append([largest, *subset])
                else:
                    yield [largest, *subset]
        yield from sorted(partial_bins, key=sum, reverse=True)

    def subsets(self, free_space: int) -> Iterator[tuple[Bin, int]]:
        """Yield ``(subset, free_space)`` for subsets that no smaller item can extend, larger items first.

        The largest remaining item is excluded because it is already in the bin.
        """
        items, selected_indices = self.remaining, []
        end = len(items) - 1
        for _ in range(self.steps_per_bin):
            if self.steps_left <= 0:
                return
            self.steps_left -= 1
            while (end := bisect_right(items, free_space, 0, end) - 1) >= 0:
                selected_indices.append(end)
                free_space -= items[end]
            yield [items[idx] for idx in selected_indices], free_space

            # Backtrack to the last selected item that can be replaced with a smaller one.
            while end <= 0:
                if not selected_indices:
                    return
                size = items[selected_indices.pop()]
                free_space += size
                end = bisect_left(items, size)

    def is_dominated(self, subset: Bin, free_space: int) -> bool:
        """Check whether an unselected item fits in place of some items in ``subset`` and is at least as large."""
        items = self.remaining
        single_sizes, subset_sums = set(), set()
        for size in subset:
            subset_sums |= {
                size + partial_sum for partial_sum in single_sizes | subset_sums
            }
            single_sizes.add(size)
        self.steps_left -= len(subset_sums) // 8
        # Swapping a single item for one of equal size is a no-op, so require a strictly larger one.
        swap_ranges = [
            (1, free_space),
            *((size + 1, size + free_space) for size in single_sizes),
        ]
        for low, high in [
            *swap_ranges,
            *((total, total + free_space) for total in subset_sums),
        ]:
            n_items = bisect_right(items, high, 0, len(items) - 1) - bisect_left(
                items, low
            )
            if n_items > 0 and n_items > sum(low <= size <= high for size in subset):
                return True
        return False

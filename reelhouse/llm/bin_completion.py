"""Bin completion: branch-and-bound bin packing for a bounded group of item lengths.

Based on Korf, "An Improved Algorithm for Optimal Bin Packing" (2003). Each node takes the longest
remaining item and branches over the undominated completions of its bin, fullest first. A branch is
pruned once its waste rules out a packing with fewer bins than the incumbent, which is initialized
by best-fit decreasing. The problem is NP-hard, so the search has a step budget and returns the
incumbent when it is exhausted. Every item is always packed.
"""

from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

Bins = list[list[int]]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> Bins:
    """Place each item, longest first, into the fullest bin that can hold it."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_bitset = 0
    for length in sorted(lengths, reverse=True):
        if candidates := free_space_bitset >> length:
            free_space = length + (candidates & -candidates).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_bitset ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_free_space[free_space - length].append(target_bin)
        free_space_bitset |= 1 << free_space - length
    return bins


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unavoidable waste in long items' bins."""
    sorted_lengths = sorted(lengths)
    left = 0
    right = len(sorted_lengths)
    waste = 0
    carry = 0
    while left < right and 2 * sorted_lengths[right - 1] > capacity:
        right -= 1
        free_space = capacity - sorted_lengths[right]
        while left < right and sorted_lengths[left] <= free_space:
            carry = carry + sorted_lengths[left]
            left = left + 1
        waste = waste + max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(sorted_lengths) + waste) // capacity)


def complete_bins(lengths: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack lengths from 1 to `capacity` into bins, optimally if solved within `max_steps`."""
    best = best_fit_decreasing(lengths, capacity)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    remaining = _RemainingLengths(lengths, capacity, max_steps)
    path: Bins = []
    # Track the completions tried at each open node and the total waste allowed in later bins.
    tried_counts = [0]
    waste_budget = (len(best) - 1) * capacity - sum(lengths)
    while tried_counts and len(best) > lower_bound and remaining.steps_left > 0:
        completion = next(
            islice(remaining.fillings(waste_budget), tried_counts[-1], None), None
        )
        tried_counts[-1] += 1
        if completion:
            remaining.take(completion)
            path.append(completion)
            tried_counts.append(0)
            waste_budget -= capacity - sum(completion)
            if not remaining.sizes:
                waste_budget -= (len(best) - len(path)) * capacity
                best = list(path)
        else:
            tried_counts.pop()
            if path:
                remaining.put_back(path[-1])
                waste_budget += capacity - sum(path.pop())
    return best


class _RemainingLengths:
    """Multiset of the lengths not yet packed. Subset sums are represented as integer bitsets."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int):
        self.counts = Counter(lengths)
        self.capacity = capacity
        self.steps_left = max_steps
        self.sizes = sorted(self.counts)

    def take(self, lengths: list[int]) -> None:
        for length in lengths:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.sizes[bisect_right(self.sizes, length) - 1]

    def put_back(self, lengths: list[int]) -> None:
        for length in lengths:
            if not self.counts[length]:
                insort(self.sizes, length)
            self.counts[length] += 1

    def fillings(self, max_waste: int) -> Iterator[list[int]]:
        """Yield the undominated bins containing the longest item, in order of increasing waste."""
        self.steps_left -= 1
        if not self.sizes or max_waste < 0:
            return
        longest = self.sizes[-1]
        free_space = self.capacity - longest
        if self._available(free_space, longest):
            # A single item that fills the bin exactly dominates every other completion.
            yield [longest, free_space]
            return
        sizes = self.sizes[: bisect_right(self.sizes, free_space)]
        reachable = self._reachable_sums(sizes, longest, free_space)
        for waste in range(min(max_waste, free_space) + 1):
            for subset in self._subsets(
                sizes, longest, reachable, len(sizes), free_space - waste
            ):
                self.steps_left -= 1
                if self.steps_left < 0:
                    return
                if not self._dominated(subset, sizes, longest, waste):
                    yield [longest, *subset]

    def _available(self, size: int, longest: int) -> int:
        return self.counts.get(size, 0) - (size == longest)

    def _reachable_sums(
        self, sizes: list[int], longest: int, free_space: int
    ) -> list[int]:
        """Return bitsets of subset sums up to `free_space`; entry i uses the first i sizes."""
        full_mask = (1 << free_space + 1) - 1
        reachable = [1]
        for size in sizes:
            sums = reachable[-1]
            if sums == full_mask:
                break
            for _ in range(min(self._available(size, longest), free_space // size)):
                sums |= sums << size & full_mask
            reachable.append(sums)
        return reachable + reachable[-1:] * (len(sizes) + 1 - len(reachable))

    def _subsets(
        self,
        sizes: list[int],
        longest: int,
        reachable: list[int],
        num_sizes: int,
        target: int,
    ) -> Iterator[list[int]]:
        """Yield multisets of the first `num_sizes` sizes that sum to `target`, long sizes first."""
        if not target:
            yield []
        for index in reversed(range(bisect_right(sizes, target, hi=num_sizes))):
            if not reachable[index + 1] >> target & 1:
                return
            size = sizes[index]
            for copies in range(
                min(self._available(size, longest), target // size), 0, -1
            ):
                remainder = target - copies * size
                if reachable[index] >> remainder & 1:
                    for subset in self._subsets(
                        sizes, longest, reachable, index, remainder
                    ):
                        yield [size] * copies + subset

    def _dominated(
        self, subset: list[int], sizes: list[int], longest: int, waste: int
    ) -> bool:
        """Return True if an excluded item could be added to the bin or replace part of `subset`."""
        sums, multi_item_sums = 1, 0
        for size in subset:
            multi_item_sums |= (sums & ~1) << size
            sums |= sums << size
        used_counts = Counter(subset)
        slack_mask = (1 << waste) - 1
        return any(
            multi_item_sums >> size & 1 or sums << waste >> size & slack_mask
            for size in sizes
            if self._available(size, longest) > used_counts.get(size, 0)
        )

"""Best-fit-decreasing bin packing in O(log capacity) time per item.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from collections import defaultdict
from collections.abc import Sequence


class BinCapacityTree:
    """Index of bins by free space, backed by a range-maximum segment tree."""

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins = defaultdict(list)

    def add(self, bin_index: int, free_space: int) -> None:
        """Add a bin with the given free space."""
        self._bins[free_space].append(bin_index)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as ``(bin_index, free_space)``, or None if none fit."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < size)
        free_space = node - self._first_leaf
        bin_index = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set_leaf(free_space, 0)
        return bin_index, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return the item indices in each bin.

    Sizes must be between 1 and ``capacity``. Items of equal size are packed in input order.
    """
    bins, open_bins = [], BinCapacityTree(capacity)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bin_index, free_space = open_bins.take_tightest(sizes[item]) or (
            len(bins),
            capacity,
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        if free_space > sizes[item]:
            open_bins.add(bin_index, free_space - sizes[item])
    return bins

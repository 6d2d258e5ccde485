"""Column generation solver for the cutting-stock problem on a histogram of lengths.

A *pattern* is the number of items of each size in a bin. A linear program chooses how often to use
each pattern, and a knapsack subproblem over its dual prices finds improving patterns. See Gilmore
and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem" (1961). Running time
depends on the capacity and the number of sizes, not on the number of items.
"""

import numpy as np

# Relative optimality gap at which the solver stops. Every iteration is feasible, so the iteration
# limit, which guards against stalling, can only cost some extra padding.
TOLERANCE = 1e-4
MAX_PRICING_ROUNDS = 1000

Plan = list[tuple[np.ndarray, int]]

_EPSILON = 1e-9


def choose_size_classes(
    lengths: np.ndarray, counts: np.ndarray, max_classes: int
) -> np.ndarray:
    """Select up to ``max_classes`` of the ascending lengths, keeping waste from rounding up low."""
    sizes, counts = lengths, counts.copy()
    while len(sizes) > max_classes:
        merge_index = np.argmin(counts[:-1] * np.diff(sizes))
        counts[merge_index + 1] += counts[merge_index]
        sizes = np.delete(sizes, merge_index)
        counts = np.delete(counts, merge_index)
    return sizes


def plan_bins(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Plan:
    """Return ``(pattern, n_bins)`` pairs that exactly meet ``demand`` for the ascending ``sizes``.

    The fractional solution is rounded down, and the few remaining items are packed largest first.
    """
    if not len(sizes):
        return []
    plan, remaining = [], demand.copy()
    for pattern, usage in zip(
        *solve_lp_relaxation(sizes, demand, capacity), strict=True
    ):
        if n_bins := min(
            int(usage + _EPSILON), _max_pattern_repeats(pattern, remaining)
        ):
            plan.append((pattern, n_bins))
            remaining -= n_bins * pattern
    return plan + plan_bins_greedy(sizes, remaining, capacity)


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the basis patterns (one per size) and their usage, using the revised simplex method.

    Greedy patterns are always candidates alongside the priced ones, which saves most iterations.
    """
    greedy = [pattern for pattern, _ in plan_bins_greedy(sizes, demand, capacity)]
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    usage = inverse @ demand
    lower_bound = (sizes / capacity) @ demand
    for _ in range(MAX_PRICING_ROUNDS):
        prices = inverse.sum(axis=0)
        candidates = np.vstack(
            [find_best_patterns(sizes, prices, capacity), greedy], dtype=float
        )
        lower_bound = max(lower_bound, usage.sum() / (candidates @ prices).max())
        if usage.sum() <= lower_bound + max(lower_bound * TOLERANCE, 0.5):
            break
        for _ in range(len(candidates)):
            pattern_values = candidates @ inverse.sum(axis=0)
            if pattern_values.max() <= 1 + _EPSILON:
                break
            entering = candidates[pattern_values.argmax()]
            basis[_pivot(inverse, usage, entering)] = entering
    return basis, usage


def plan_bins_greedy(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Plan:
    """Build a plan by filling each bin in turn with the largest items that still fit."""
    plan, remaining = [], demand.copy()
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_space = capacity
        for item in np.flatnonzero(remaining)[::-1]:
            pattern[item] = min(remaining[item], free_space // sizes[item])
            free_space -= pattern[item] * sizes[item]
        plan.append((pattern, n_bins := _max_pattern_repeats(pattern, remaining)))
        remaining -= n_bins * pattern
    return plan


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each size, using one unbounded knapsack table."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > _EPSILON):
        size, price = sizes[item], prices[item]
        # Binary decomposition: adding 1, 2, 4, ... copies in turn covers every item count.
        while size <= capacity and price > best_values[size] + _EPSILON:
            candidate_values = best_values[:-size] + price
            is_better = candidate_values > best_values[size:] + _EPSILON
            np.copyto(best_values[size:], candidate_values, where=is_better)
            last_item[size:][is_better] = item
            size, price = 2 * size, 2 * price

    patterns = np.eye(len(sizes), dtype=np.int64)
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[unfilled]]
        patterns[unfilled, items] += 1
        free_space[unfilled] -= sizes[items]
    return patterns


def _pivot(inverse: np.ndarray, usage: np.ndarray, entering: np.ndarray) -> int:
    """Update ``inverse`` and ``usage`` in place and return the entering pattern's basis index."""
    direction = inverse @ entering
    eligible = np.flatnonzero(direction > 1e-7)
    leaving = eligible[np.argmin(usage[eligible] / direction[eligible])]
    pivot_row = inverse[leaving] / direction[leaving]
    step = usage[leaving] / direction[leaving]
    inverse -= np.outer(direction, pivot_row)
    np.maximum(usage - step * direction, 0, out=usage)
    inverse[leaving], usage[leaving] = pivot_row, step
    return leaving


def _max_pattern_repeats(pattern: np.ndarray, demand: np.ndarray) -> int:
    return int((demand[pattern > 0] // pattern[pattern > 0]).min())

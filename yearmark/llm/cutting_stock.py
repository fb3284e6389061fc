"""Solve the cutting-stock problem for a length histogram by column generation (Gilmore and Gomory, 1961).

A pattern is a multiset of lengths that fits in one sequence. A linear program chooses how often to use
each pattern, and a knapsack subproblem uses its dual prices to find new patterns that lower the objective.
Time and memory are at most quadratic in the capacity and independent of the number of items.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

Pattern = tuple[int, ...]

EPSILON = 1e-7
# Dual prices change with every pivot, so re-solve the knapsack after this many pivots.
PIVOTS_PER_PRICING = 30


@dataclass(frozen=True)
class LPRelaxation:
    """Fractional `amounts` of `patterns` that meet the demand exactly. `floor` is a lower bound on the sequence count."""

    patterns: list[Pattern]
    amounts: np.ndarray
    floor: float
    pivots: int


def solve_lp_relaxation(
    demand: Mapping[int, int],
    capacity: int,
    tolerance: float = 5e-4,
    max_pivots: int = 600,
) -> LPRelaxation:
    """Improve a greedy initial basis with the revised simplex method, pricing columns with `solve_knapsack`.

    Stops when the relative optimality gap is within `tolerance`, or after about `max_pivots` pivots.
    Every intermediate solution meets the full demand, so stopping early only adds a little padding.
    """
    basis = _SimplexBasis(demand, capacity)
    lower_bound = sum(length * n for length, n in demand.items()) / capacity
    while demand and basis.pivots < max_pivots:
        best_values, last_lengths = solve_knapsack(basis.prices)
        # No pattern exceeds the best value, so the prices divided by that value are dual feasible.
        lower_bound = max(
            lower_bound, basis.amounts.sum() / max(best_values[capacity], 1.0)
        )
        if basis.amounts.sum() <= lower_bound * (1 + max(tolerance, 2 * EPSILON)):
            break
        basis.improve(_best_patterns_by_length(basis.lengths, last_lengths))
    return LPRelaxation(basis.patterns, basis.amounts, lower_bound, basis.pivots)


def round_patterns(
    relaxation: LPRelaxation, demand: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Round the LP solution to integer pattern counts that cover every item exactly once.

    Amounts are rounded down, then up by largest fractional part while enough items remain. The few
    leftover items are packed into new patterns, longest first.
    """
    remaining = _demand_histogram(demand, capacity, np.int64)
    pattern_counts = Counter()

    def allocate_pattern(pattern: Pattern, max_count: float) -> None:
        lengths, copies = np.unique(pattern, return_counts=True)
        if count := int(min(max_count, (remaining[lengths] // copies).min())):
            remaining[lengths] -= count * copies
            pattern_counts[pattern] += count

    for pattern, amount in zip(relaxation.patterns, relaxation.amounts):
        allocate_pattern(pattern, amount + EPSILON)
    for fraction, pattern in sorted(
        zip((relaxation.amounts + EPSILON) % 1, relaxation.patterns), reverse=True
    ):
        allocate_pattern(pattern, round(fraction))
    while remaining.any():
        allocate_pattern(_fill_longest_first(remaining, capacity), math.inf)
    return pattern_counts


def solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the unbounded knapsack, returning the best value and the last length added (0 if none) for each capacity."""
    best_values = np.zeros(len(prices))
    last_lengths = np.zeros(len(prices), np.intp)
    for capacity in range(1, len(prices)):
        candidate_values = prices[capacity:0:-1] + best_values[:capacity]
        best = candidate_values.argmax()
        if candidate_values[best] > 0:
            best_values[capacity], last_lengths[capacity] = (
                candidate_values[best],
                capacity - best,
            )
    return best_values, last_lengths


class _SimplexBasis:
    """A simplex basis with one pattern per distinct length, along with its inverse matrix and dual prices."""

    def __init__(self, demand: Mapping[int, int], capacity: int):
        self.lengths = np.array(sorted(demand), np.intp)
        self.pivots = 0
        initial = list(_build_initial_basis(demand, capacity))
        self.patterns = [pattern for pattern, _ in initial]
        self.amounts = np.array([amount for _, amount in initial])
        matrix = np.zeros((len(initial), len(initial)))
        for column, pattern in enumerate(self.patterns):
            np.add.at(matrix[:, column], np.searchsorted(self.lengths, pattern), 1)
        self.inverse = np.linalg.inv(matrix)
        self.prices = np.zeros(capacity + 1)
        self.prices[self.lengths] = self.inverse.sum(axis=0)

    def improve(self, candidates: np.ndarray) -> None:
        """Pivot in `candidates` with negative reduced cost, favoring those with fewer items as they allow larger steps."""
        sizes = np.count_nonzero(candidates, axis=1)
        for _ in range(PIVOTS_PER_PRICING):
            values = self.prices[candidates].sum(axis=1)
            improving = np.flatnonzero(values > 1 + EPSILON)
            if not len(improving):
                return
            entering = improving[
                np.argmax((values[improving] - 1) / sizes[improving] ** 2)
            ]
            self._pivot(
                tuple(
                    sorted(
                        candidates[entering, : sizes[entering]].tolist(), reverse=True
                    )
                ),
                values[entering],
            )

    def _pivot(self, pattern: Pattern, value: float) -> None:
        direction = self.inverse[:, np.searchsorted(self.lengths, pattern)].sum(axis=1)
        decreasing = np.flatnonzero(direction > EPSILON)
        # Break near-ties in the ratio test by the largest pivot element, for numerical stability.
        leaving = decreasing[
            np.argmin((self.amounts[decreasing] + EPSILON) / direction[decreasing])
        ]
        step = self.amounts[leaving] / direction[leaving]
        pivot_row = self.inverse[leaving] / direction[leaving]
        rows = np.flatnonzero(np.abs(direction) > EPSILON**2)
        columns = np.flatnonzero(np.abs(pivot_row) > EPSILON**2)
        self.inverse[np.ix_(rows, columns)] -= np.outer(
            direction[rows], pivot_row[columns]
        )
        self.amounts = np.maximum(self.amounts - step * direction, 0)
        self.inverse[leaving], self.amounts[leaving], self.patterns[leaving] = (
            pivot_row,
            step,
            pattern,
        )
        self.prices[self.lengths] -= (value - 1) * pivot_row
        self.pivots += 1


def _build_initial_basis(
    demand: Mapping[int, int], capacity: int
) -> Iterator[tuple[Pattern, float]]:
    """Yield a (pattern, amount) that covers the remaining demand for each length, longest first.

    Spare capacity is filled with shorter lengths that have enough demand left for that amount.
    """
    remaining = _demand_histogram(demand, capacity, float)
    for length in sorted(demand, reverse=True):
        copies, spare_capacity = divmod(capacity, length)
        amount, remaining[length] = max(remaining[length], 0) / copies, 0
        fillers = _fill_longest_first(remaining // max(amount, EPSILON), spare_capacity)
        np.subtract.at(remaining, list(fillers), amount)
        yield (length,) * copies + fillers, amount


def _fill_longest_first(available: np.ndarray, spare_capacity: int) -> Pattern:
    pattern, max_length = (), spare_capacity
    while len(feasible_lengths := np.flatnonzero(available[: max_length + 1] > 0)):
        length = int(feasible_lengths[-1])
        copies = int(min(available[length], spare_capacity // length))
        pattern = pattern + (length,) * copies
        spare_capacity = spare_capacity - copies * length
        max_length = min(spare_capacity, length - 1)
    return pattern


def _best_patterns_by_length(
    lengths: np.ndarray, last_lengths: np.ndarray
) -> np.ndarray:
    """Return one zero-padded row per length with the best pattern containing that length."""
    columns = [lengths]
    spare_capacity = len(last_lengths) - 1 - lengths
    while last_lengths[spare_capacity].any():
        columns.append(last_lengths[spare_capacity])
        spare_capacity = spare_capacity - last_lengths[spare_capacity]
    return np.column_stack(columns)


def _demand_histogram(
    demand: Mapping[int, int], capacity: int, dtype: type
) -> np.ndarray:
    counts = np.zeros(capacity + 1, dtype)
    counts[list(demand)] = list(demand.values())
    return counts

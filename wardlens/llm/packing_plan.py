"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

Pieces of equal length are interchangeable, so a plan needs only their counts. Its size and cost
depend on the sequence capacity rather than the corpus size.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Layout:
    """A packing pattern of ``(length, piece count)`` runs, and the number of ``sequences`` that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int

    @property
    def tokens(self) -> int:
        return sum(length * n_pieces for length, n_pieces in self.runs)


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, small_share: float, groups: int
) -> list[Layout]:
    """Return layouts that hold exactly the pieces in ``histogram``, which maps each length to its count."""
    large = {
        length: count
        for length, count in histogram.items()
        if small_share * capacity < length < capacity
    }
    lengths_by_size = round_up_in_groups(large, groups)
    demand = {
        size: sum(count for _, count in lengths)
        for size, lengths in lengths_by_size.items()
    }
    layouts = [
        layout
        for configuration, n_sequences in optimal_configurations(demand, capacity)
        for layout in _assign_actual_lengths(
            configuration, n_sequences, lengths_by_size
        )
    ]
    # Still unassigned: small pieces, full-length pieces, and the few left over from rounding down the LP solution.
    remaining = Counter(
        {length: count for length, count in histogram.items() if length not in large}
    )
    for lengths in lengths_by_size.values():
        remaining.update(dict(lengths))
    return pack_best_fit(layouts, remaining, capacity)


def round_up_in_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split the pieces, longest first, into groups of equal count, keyed by each group's maximum length."""
    group_size = -(-sum(histogram.values()) // groups)
    groups_by_size: dict[int, Counter] = {}
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                group, free_slots = (
                    groups_by_size.setdefault(length, Counter()),
                    group_size,
                )
            n_assigned = min(count, free_slots)
            group[length] += n_assigned
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return {size: deque(group.items()) for size, group in groups_by_size.items()}


def optimal_configurations(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[dict[int, int], int]]:
    """Return the configurations in an optimal cover of ``demand``, each with its sequence count rounded down.

    Solves the configuration linear program by the simplex method with knapsack-based column generation
    (Gilmore and Gomory, 1961). Rounding down leaves less than one sequence per size uncovered.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand, reverse=True))
    demand_vector = np.array([demand[size] for size in sizes], np.float64)
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands to avoid ties in the ratio test, which prevents cycling.
    solution = (
        basis_inverse.diagonal()
        * demand_vector
        * np.random.default_rng(0).uniform(1, 1 + 1e-6, len(sizes))
    )
    while True:
        prices = basis_inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + 1e-6:
            break
        direction = (basis_inverse * entering).sum(axis=1)
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        step = solution[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        solution -= step * direction
        basis_inverse -= np.outer(direction, pivot_row)
        basis[:, leaving], solution[leaving], basis_inverse[leaving] = (
            entering,
            step,
            pivot_row,
        )
    sequence_counts = np.floor((basis_inverse * demand_vector).sum(axis=1) + 1e-6)
    return [
        (
            {
                int(size): int(n_pieces)
                for size, n_pieces in zip(sizes, column)
                if n_pieces
            },
            int(n_sequences),
        )
        for column, n_sequences in zip(basis.T, sequence_counts)
        if n_sequences > 0
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the piece count per size that maximizes one sequence's total price. ``sizes`` must be descending."""
    max_smaller_price = np.append(
        np.maximum.accumulate(prices[::-1])[::-1][1:], 0
    ).clip(0)
    undominated = np.flatnonzero(prices > max_smaller_price + _TOLERANCE)
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    min_size = sizes[undominated].min(initial=capacity)
    # Every piece has at least ``min_size`` tokens, so that many capacities can be solved in one vectorized step.
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        residual = capacities[:, None] - sizes[undominated]
        totals = np.where(residual >= 0, best_value[residual] + prices[undominated], 0)
        best_value[capacities], last_item[capacities] = (
            totals.max(axis=1),
            undominated[totals.argmax(axis=1)],
        )
    piece_counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while last_item[free_space] >= 0:
        piece_counts[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return piece_counts


def _assign_actual_lengths(
    configuration: Mapping[int, int],
    n_sequences: int,
    lengths_by_size: Mapping[int, deque],
) -> list[Layout]:
    """Replace a configuration's rounded sizes with actual piece lengths, consuming them from ``lengths_by_size``."""
    layouts = [Layout((), n_sequences)]
    for size in Counter(configuration).elements():
        layouts = [
            Layout(layout.runs + runs, count)
            for layout in layouts
            for runs, count in _take_pieces(lengths_by_size[size], layout.sequences)
        ]
    return layouts


def _take_pieces(
    lengths: deque[tuple[int, int]], n_needed: int
) -> Iterator[tuple[tuple, int]]:
    while n_needed and lengths:
        length, count = lengths.popleft()
        if count > n_needed:
            lengths.appendleft((length, count - n_needed))
        yield ((length, 1),), min(count, n_needed)
        n_needed -= min(count, n_needed)
    if n_needed:
        yield (), n_needed


def pack_best_fit(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack by best-fit decreasing: add each piece, longest first, to the fullest sequence it fits in or a new one."""
    by_free_space: list[list[Layout]] = [[] for _ in range(capacity + 1)]

    def add_layout(runs: tuple, n_sequences: int) -> None:
        if runs and n_sequences:
            layout = Layout(runs, n_sequences)
            by_free_space[capacity - layout.tokens].append(layout)

    for layout in layouts:
        add_layout(layout.runs, layout.sequences)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            target = (
                by_free_space[free_space].pop()
                if by_free_space[free_space]
                else Layout((), count)
            )
            # The chosen sequence remains the best fit for as long as pieces of this length fit in it.
            n_pieces = min(free_space // length, count)
            n_filled = min(target.sequences, count // n_pieces)
            add_layout((*target.runs, (length, n_pieces)), n_filled)
            add_layout(target.runs, target.sequences - n_filled)
            count -= n_filled * n_pieces
    return [layout for layouts in by_free_space for layout in layouts]

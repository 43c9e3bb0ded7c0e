"""The cutting-stock problem, solved by column generation (Gilmore and Gomory, Operations Research 1961).

The input is a histogram of widths, so the runtime depends on the bin capacity rather than the number of pieces.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

_OPTIMALITY_GAP = 1e-4
_EPSILON = 1e-9
_PIVOTS_PER_WIDTH = 30


@dataclass(frozen=True)
class Pattern:
    """A cutting pattern: the number of pieces of each width in one bin, and the number of bins that use it."""

    pieces: dict[int, int]
    repeats: int


def plan_patterns_with_splits(
    histogram: Mapping[int, int], capacity: int, max_waste: float
) -> tuple[int, list[Pattern]]:
    """Return a split width and the patterns for packing the pieces after splitting them at its multiples.

    Pieces that exactly fill a bin are never split. Some widths pack poorly, such as those just over half a bin.
    The split width starts at the capacity, which splits nothing, and drops to a divisor of the capacity about
    half as large until the fraction of bins in excess of the lower bound is at most ``max_waste``.
    """
    min_bins, split_width = (
        -(-sum(width * count for width, count in histogram.items()) // capacity),
        capacity,
    )
    while True:
        split_histogram = Counter()
        for width, count in histogram.items():
            n_full_parts, remainder = (
                (0, width) if width == capacity else divmod(width, split_width)
            )
            split_histogram[split_width] += n_full_parts * count
            split_histogram[remainder] += count if remainder else 0
        patterns = plan_patterns(+split_histogram, capacity)
        n_bins = sum(pattern.repeats for pattern in patterns)
        if n_bins - min_bins <= max_waste * n_bins or split_width == 1:
            return split_width, patterns
        split_width = next(
            width for width in range(split_width // 2, 0, -1) if capacity % width == 0
        )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that pack exactly the pieces in the histogram into a near-minimal number of bins.

    The LP solution is rounded down. That leaves less than one bin per width, which is packed by first-fit decreasing.
    """
    widths = np.array(sorted(histogram), np.int64)
    remaining = np.array([histogram[width] for width in widths], np.int64)
    patterns = []

    def add_pattern(counts: np.ndarray, max_repeats: int) -> None:
        indices = np.flatnonzero(counts)
        repeats = min(max_repeats, int((remaining[indices] // counts[indices]).min()))
        if repeats > 0:
            patterns.append(
                Pattern(
                    dict(zip(widths[indices].tolist(), counts[indices].tolist())),
                    repeats,
                )
            )
            remaining[indices] -= repeats * counts[indices]

    for counts, bin_count in zip(*solve_relaxation(widths, remaining, capacity)):
        add_pattern(counts, int(bin_count + 1e-3))
    while remaining.any():
        add_pattern(
            _fill_widest_first(widths, remaining, capacity), int(remaining.max())
        )
    return patterns


def solve_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns as rows of piece counts and the fractional bin count of each.

    Uses the revised simplex method, starting from one pattern per width. The entering pattern is the solution of
    a knapsack problem over the dual prices. Iteration stops within ``_OPTIMALITY_GAP`` of a proven lower bound.
    Every basis is feasible, so stopping a stalled solve at the pivot limit only costs some extra padding.
    """
    basis = np.diag(capacity // widths)
    inverse = np.diag(1 / (capacity // widths))
    # Perturb the demand slightly to break ties between pivots, which could otherwise cause cycling.
    bin_counts = inverse @ (
        demand + 1e-6 * np.random.default_rng(0).random(len(widths))
    )
    lower_bound = float(widths @ demand) / capacity
    for _ in range(_PIVOTS_PER_WIDTH * len(widths)):
        prices = inverse.sum(axis=0)
        entering = find_best_pattern(widths, prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (prices @ entering))
        if bin_counts.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        direction = inverse @ entering
        ratios = np.divide(
            bin_counts,
            direction,
            out=np.full(len(widths), np.inf),
            where=direction > _EPSILON,
        )
        leaving = ratios.argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        bin_counts = np.maximum(bin_counts - ratios[leaving] * direction, 0)
        basis[leaving], inverse[leaving], bin_counts[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )
    return basis, bin_counts


def find_best_pattern(
    widths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the piece counts with the highest total price that fit in a bin (unbounded knapsack DP)."""
    price_by_width = np.zeros(capacity + 1)
    price_by_width[widths] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_piece = [0] * (capacity + 1)
    for size in range(1, capacity + 1):
        totals = best_value[:size] + price_by_width[size:0:-1]
        prev_size = totals.argmax()
        best_value[size], last_piece[size] = totals[prev_size], size - prev_size

    counts = np.zeros(capacity + 1, np.int64)
    size = capacity
    while size:
        # A zero-price piece represents unused capacity.
        counts[last_piece[size]] += price_by_width[last_piece[size]] > 0
        size -= last_piece[size]
    return counts[widths]


def _fill_widest_first(
    widths: np.ndarray, remaining: np.ndarray, free_space: int
) -> np.ndarray:
    counts = np.zeros_like(remaining)
    for index in np.flatnonzero(remaining)[::-1]:
        counts[index] = min(remaining[index], free_space // widths[index])
        free_space -= counts[index] * widths[index]
    return counts

"""Build a sequence packing plan from a histogram of piece lengths.

Implements non-negative least-squares histogram packing (Krell et al., 2021). The input is one count
per length, so the cost depends on the capacity rather than the corpus size.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Maximum dimension of the solver's square matrix. For larger capacities, lengths are rounded up to
# multi-token units so that every length is still included in the fit.
FITTED_UNITS = 1024

# A pattern whose gain is below this fraction of a piece would be lost in rounding.
_TOLERANCE = 0.05


class Pattern(NamedTuple):
    """A sequence layout of ordered ``(length, piece count)`` pairs, used ``repeats`` times."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns that exactly cover a ``{length: count}`` histogram."""
    unit_size = math.ceil(capacity / FITTED_UNITS)
    target_counts = np.zeros(math.ceil(capacity / unit_size) + 1)
    for length, count in histogram.items():
        target_counts[math.ceil(length / unit_size)] += count
    patterns = enumerate_full_patterns(
        np.flatnonzero(target_counts), capacity // unit_size
    )
    fitted = fit_repeats(patterns, target_counts)

    def build_plan(round_up_threshold: float) -> list[Pattern]:
        rounded, remaining = _round_repeats(
            patterns, fitted, histogram, unit_size, round_up_threshold
        )
        return pack_best_fit(remaining, capacity, rounded)

    # Rounding matters when there are few pieces per length, so try several thresholds.
    return min(
        map(build_plan, (0.5, 0.75, 1)), key=lambda plan: sum(p.repeats for p in plan)
    )


def enumerate_full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return all combinations of up to three lengths that sum to ``capacity``.

    Each row is in descending order and padded with zeros.
    """
    choices = np.append(0, lengths)
    first, second = (grid.ravel() for grid in np.meshgrid(lengths, choices))
    third = capacity - first - second
    is_valid = (first >= second) & (second >= third) & np.isin(third, choices)
    patterns = np.column_stack([first[is_valid], second[is_valid], third[is_valid]])
    return patterns[np.argsort(patterns[:, 2], kind="stable")]


def fit_repeats(patterns: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Uses the Lawson-Hanson active-set method. It selects no more patterns than there are lengths,
    so rounding affects only a bounded number of sequences.
    """
    active = _ActiveSet(patterns, target_counts)
    columns = np.ascontiguousarray(patterns.T)
    repeats = np.zeros(0)
    for _ in range(10 * min(len(patterns), len(target_counts))):
        residual = target_counts - _pattern_histogram(
            patterns[active.members], repeats, len(target_counts)
        )
        gains = sum(residual.take(column) for column in columns)
        if gains.max() <= _TOLERANCE or not active.add(int(gains.argmax())):
            break
        repeats = np.append(repeats, 0)
        while (solution := active.solve()).min() < 0:
            # Step towards the unconstrained optimum until a count hits zero, then drop its pattern.
            negative_indices = np.flatnonzero(solution < 0)
            step_sizes = repeats[negative_indices] / (
                repeats[negative_indices] - solution[negative_indices]
            )
            repeats += step_sizes.min() * (solution - repeats)
            drop_index = negative_indices[step_sizes.argmin()]
            active.drop(drop_index)
            repeats[drop_index] = repeats[-1]
            repeats = np.maximum(repeats[:-1], 0)
        repeats = solution
    fitted = np.zeros(len(patterns))
    fitted[active.members] = repeats
    return fitted


def pack_best_fit(
    histogram: Mapping[int, int],
    capacity: int,
    initial_patterns: Sequence[Pattern] = (),
) -> list[Pattern]:
    """Pack pieces by best-fit decreasing, filling identical sequences in bulk."""
    sequences = sorted(
        (capacity - sum(map(math.prod, contents)), contents, repeats)
        for contents, repeats in [
            *initial_patterns,
            Pattern((), sum(histogram.values())),
        ]
    )
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space, contents, repeats = sequences.pop(
                bisect_left(sequences, (length,))
            )
            per_sequence = min(free_space // length, count)
            num_filled = min(repeats, count // per_sequence)
            insort(
                sequences,
                (
                    free_space - per_sequence * length,
                    (*contents, (length, per_sequence)),
                    num_filled,
                ),
            )
            if num_filled < repeats:
                insort(sequences, (free_space, contents, repeats - num_filled))
            count -= per_sequence * num_filled
    return [
        Pattern(contents, repeats) for _, contents, repeats in sequences if contents
    ]


def _round_repeats(
    patterns: np.ndarray,
    fitted: np.ndarray,
    histogram: Mapping[int, int],
    unit_size: int,
    round_up_threshold: float,
) -> tuple[list[Pattern], Counter]:
    """Round repeats down, then up while pieces remain; return the patterns and unassigned pieces."""
    active_indices = np.flatnonzero(fitted)
    by_fraction = active_indices[
        np.argsort(-(fitted[active_indices] % 1), kind="stable")
    ]
    requests = [(index, int(fitted[index])) for index in active_indices]
    requests += [
        (index, 1) for index in by_fraction if fitted[index] % 1 >= round_up_threshold
    ]
    remaining, repeats = Counter(histogram), Counter()
    for index, requested in requests:
        while requested and (
            required := _pick_longest_remaining(
                patterns[index].tolist(), unit_size, remaining
            )
        ):
            allocated = min(
                requested,
                *(remaining[length] // count for length, count in required.items()),
            )
            repeats[tuple(required.items())] += allocated
            remaining.subtract(
                {length: count * allocated for length, count in required.items()}
            )
            requested -= allocated
    return [Pattern(*item) for item in repeats.items()], +remaining


def _pick_longest_remaining(
    pattern: list[int], unit_size: int, remaining: Counter
) -> Counter | None:
    """Map each length in units to its longest available token length; return None if one has none."""
    required = Counter()
    for units in filter(None, pattern):
        lengths = range(units * unit_size, (units - 1) * unit_size, -1)
        if not (
            longest := next((n for n in lengths if remaining[n] > required[n]), None)
        ):
            return None
        required[longest] += 1
    return required


def _pattern_histogram(
    patterns: np.ndarray, repeats: np.ndarray, size: int
) -> np.ndarray:
    counts = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), size)
    counts[0] = 0
    return counts


class _ActiveSet:
    """The active patterns and the incrementally updated inverse of their Gram matrix."""

    def __init__(self, patterns: np.ndarray, target_counts: np.ndarray):
        self.patterns = patterns
        self.wanted = target_counts
        self.members = np.zeros(0, int)
        self.inverse = np.zeros((np.count_nonzero(target_counts),) * 2)

    def solve(self) -> np.ndarray:
        """Return the unconstrained least-squares repeat counts for the active patterns."""
        size = len(self.members)
        return self.inverse[:size, :size] @ self.wanted[
            self.patterns[self.members]
        ].sum(axis=1)

    def add(self, pattern_index: int) -> bool:
        """Append a pattern, or return False if it is linearly dependent on the active ones."""
        size = len(self.members)
        counts = _pattern_histogram(
            self.patterns[[pattern_index]], np.ones(1), len(self.wanted)
        )
        overlaps = counts[self.patterns[self.members]].sum(axis=1)
        overlap_indices = np.flatnonzero(overlaps)
        coefficients = overlaps[overlap_indices] @ self.inverse[overlap_indices, :size]
        schur_complement = counts @ counts - overlaps @ coefficients
        if schur_complement < 1e-9 or size == len(self.inverse):
            return False
        update_vector = np.append(coefficients, -1)
        self.inverse[size, :] = self.inverse[:, size] = 0
        self._update(update_vector, 1 / schur_complement)
        self.members = np.append(self.members, pattern_index)
        return True

    def drop(self, index: int) -> None:
        """Remove the member at ``index``, replacing it with the last member."""
        last = len(self.members) - 1
        self._update(
            self.inverse[index, : last + 1].copy(), -1 / self.inverse[index, index]
        )
        self.inverse[index, :] = self.inverse[last, :]
        self.inverse[:, index] = self.inverse[:, last]
        self.members[index] = self.members[last]
        self.members = self.members[:last]

    def _update(self, vector: np.ndarray, scale: float) -> None:
        rows = np.flatnonzero(np.abs(vector) > 1e-13)
        self.inverse[rows, : len(vector)] += np.outer(scale * vector[rows], vector)

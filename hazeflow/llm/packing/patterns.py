"""Plan sequence packing from a histogram of piece lengths.

A *pattern* is a list of piece lengths and the number of sequences packed that way. Each step
repeats a pattern as many times as the counts allow, so plan size and planning time depend on the
sequence capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENTS = 3


class PackingPattern(NamedTuple):
    """A number of ``sequences`` with identical ``contents``, given as (length, count) pairs."""

    sequences: int
    contents: tuple[tuple[int, int], ...]


class SubsetSumIndex:
    """Index of the available pieces by the total length of subsets of up to three pieces.

    ``_ways[k][total]`` counts the subsets of ``k`` pieces with that total. It is a direct-address
    table, so a single lookup tells whether a gap can be filled exactly.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMPLEMENTS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` pieces of the given length. A negative count removes pieces."""
        previous_count = min(self.counts[length], _MAX_COMPLEMENTS)
        self.counts[length] += count
        delta = min(self.counts[length], _MAX_COMPLEMENTS) - previous_count
        sizes = range(1, _MAX_COMPLEMENTS + 1)
        for _ in range(abs(delta)):
            for size in reversed(sizes) if delta > 0 else sizes:
                self._ways[size, length:] += (
                    np.sign(delta) * self._ways[size - 1, :-length]
                )

    def longest(self, limit: int) -> int:
        """Return the largest available length up to ``limit``, or zero if there is none."""
        available = np.flatnonzero(self.counts[: max(limit, 0) + 1])
        return int(available[-1]) if len(available) else 0

    def complement(self, gap: int) -> list[int] | None:
        """Return the fewest available lengths that sum to ``gap``, or None if none are found.

        Prefers balanced lengths to save the short pieces, which later gaps need most.
        """
        sizes = np.flatnonzero(self._ways[:, gap])
        return self._decomposed(gap, int(sizes[0]), []) if len(sizes) else None

    def _decomposed(self, gap: int, size: int, chosen: list[int]) -> list[int] | None:
        """Return ``chosen`` plus ``size`` ascending lengths that sum to ``gap``, or None."""
        if not size:
            return chosen
        lengths = np.arange(gap // size, chosen[-1] - 1 if chosen else 0, -1)
        feasible = (self.counts[lengths] > 0) & (
            self._ways[size - 1, gap - lengths] > 0
        )
        for length in lengths[feasible].tolist():
            if self.counts[length] > chosen.count(length):
                if solution := self._decomposed(
                    gap - length, size - 1, [*chosen, length]
                ):
                    return solution
        return None


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns packing exactly ``counts[length]`` pieces of each length (1 to ``capacity``).

    Each sequence starts with the longest available piece, and the index is used to fill the
    remaining gap exactly. Pieces with no exact fill are packed last, using best-fit decreasing.
    """
    index = SubsetSumIndex(counts, capacity)
    patterns = []
    residuals = {}
    while first_length := index.longest(capacity):
        if contents := _find_exact_fill(index, first_length, capacity):
            num_sequences = min(
                int(index.counts[length]) // n for length, n in contents.items()
            )
            patterns.append(PackingPattern(num_sequences, tuple(contents.items())))
            for length, n in contents.items():
                index.add(length, -n * num_sequences)
        else:
            residuals[first_length] = int(index.counts[first_length])
            index.add(first_length, -residuals[first_length])
    return patterns + best_fit_decreasing(residuals, capacity)


def _find_exact_fill(
    index: SubsetSumIndex, first_length: int, capacity: int
) -> Counter | None:
    """Greedily take the longest pieces until the index can fill the gap, or return None."""
    selected = Counter()
    gap = capacity
    length = first_length
    complement = None
    while length and complement is None:
        # Take pieces in bulk: no lookup can succeed while the gap exceeds 3x the longest length.
        count = min(max(gap // length - _MAX_COMPLEMENTS, 1), int(index.counts[length]))
        index.add(length, -count)
        selected[length] += count
        gap -= length * count
        complement = index.complement(gap)
        length = index.longest(gap)
    for length, count in selected.items():
        index.add(length, count)
    return None if complement is None else selected + Counter(complement)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, processing identical sequences as a group."""
    patterns_by_gap = []

    def insert_pattern(gap: int, num_sequences: int, contents: tuple) -> None:
        if num_sequences:
            insort(patterns_by_gap, (gap, PackingPattern(num_sequences, contents)))

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            pos = bisect_left(patterns_by_gap, (length,))
            fits = pos < len(patterns_by_gap)
            gap, (num_sequences, contents) = (
                patterns_by_gap.pop(pos) if fits else (capacity, (remaining, ()))
            )
            per_sequence = min(gap // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            insert_pattern(
                gap - per_sequence * length,
                num_used,
                (*contents, (length, per_sequence)),
            )
            insert_pattern(gap, num_sequences - num_used if fits else 0, contents)
            remaining -= num_used * per_sequence
    return [pattern for _, pattern in patterns_by_gap]

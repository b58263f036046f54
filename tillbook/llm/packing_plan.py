"""Plan the bin packing of pieces into sequences from a histogram of piece lengths.

The cost depends on the capacity rather than the number of pieces: each pattern is found once and
then reused while pieces of its lengths are available.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

# The piece lengths in one sequence, in descending order.
Pattern = tuple[int, ...]

# A pattern of three or more lengths takes only this fraction of their pieces at a time. Consuming
# lengths evenly keeps complements available for later gaps.
DRAW = 0.5

# Prefer a single piece that fills a gap to within this fraction of the capacity over an exact pair
# or triple, whose short pieces are more useful for later gaps.
NEAR_FIT = 1 / 128


def plan(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Greedily pack all pieces into few sequences and return the sequence count per pattern.

    Each sequence starts with the longest remaining piece and is completed by up to three others
    that fill its gap exactly. If there is no such complement, the best-fitting piece is added and
    the search repeats on the remaining gap.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and the capacity of {capacity}")
    inventory = _PieceInventory(counts, capacity)
    patterns = Counter()
    while longest := inventory.best_fit(capacity):
        pattern = inventory.take((longest,))
        while best := inventory.best_fit(gap := capacity - sum(pattern)):
            exact_fit = (
                None
                if 0 < gap - best <= NEAR_FIT * capacity
                else inventory.complement(gap)
            )
            pattern += inventory.take(exact_fit or (best,))
        patterns[tuple(sorted(pattern, reverse=True))] += 1 + inventory.take_more(
            pattern
        )
    return patterns


class _PieceInventory:
    """Remaining piece counts by length, with pairs and triples of lengths indexed by their sum.

    Each sum is indexed lazily on first lookup. Counts only decrease, so an entry that is found to
    be unavailable is evicted permanently.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._available = np.zeros(capacity + 1, np.int64)
        self._available[list(counts)] = list(counts.values())
        # A pair is stored as its shorter length, a triple as its longest (plus a pair lookup).
        self._pairs: dict[int, np.ndarray] = {}
        self._triples: dict[int, np.ndarray] = {}

    def best_fit(self, gap: int) -> int:
        """Return the longest available length that fits in ``gap``, or 0 if none does."""
        return int(np.flatnonzero(self._available[: gap + 1]).max(initial=0))

    def complement(self, gap: int) -> Pattern | None:
        """Return the fewest available lengths (up to three) that sum to ``gap``, or None.

        Lengths with more remaining pieces are preferred.
        """
        return (gap,) if self._available[gap] else self._pair(gap) or self._triple(gap)

    def take(self, lengths: Pattern, count: int = 1) -> Pattern:
        """Remove ``count`` pieces for each entry in ``lengths``, and return the lengths."""
        np.subtract.at(self._available, list(lengths), count)
        return lengths

    def take_more(self, pattern: Pattern) -> int:
        """Remove pieces for repeats of ``pattern``, subject to ``DRAW``, and return how many."""
        max_repeats = min(
            self._available[length] // n for length, n in Counter(pattern).items()
        )
        num_repeats = int(max_repeats if len(pattern) <= 2 else max_repeats * DRAW)
        self.take(pattern, num_repeats)
        return num_repeats

    def _pair(self, total: int, reserved: int = 0) -> Pattern | None:
        """Find a pair that sums to ``total``, excluding one piece of the ``reserved`` length."""
        shorter = self._pairs.setdefault(total, np.arange(1, total // 2 + 1))
        shorter = self._pairs[total] = shorter[self._pair_supply(shorter, total, 0) > 0]
        pair_counts = self._pair_supply(shorter, total, reserved)
        if not pair_counts.any():
            return None
        best = int(shorter[pair_counts.argmax()])
        return total - best, best

    def _pair_supply(
        self, shorter: np.ndarray, total: int, reserved: int
    ) -> np.ndarray:
        counts = [
            self._available[size] - (size == reserved)
            for size in (shorter, total - shorter)
        ]
        return np.minimum(*counts) // (1 + (2 * shorter == total))

    def _triple(self, total: int) -> Pattern | None:
        candidates = self._triples.setdefault(
            total, np.arange((total + 2) // 3, total - 1)
        )
        candidates = candidates[self._available[candidates] > 0]
        candidates = candidates[np.argsort(-self._available[candidates], kind="stable")]
        for index, length in enumerate(candidates.tolist()):
            if pair := self._pair(total - length, reserved=length):
                self._triples[total] = candidates[index:]
                return length, *pair
        self._triples[total] = candidates[:0]
        return None

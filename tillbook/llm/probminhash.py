"""Weighted word shingles, their probability Jaccard similarity, and signatures that estimate it.

The probability Jaccard similarity of weight vectors x and y is the sum, over their shared elements
i, of 1 / sum_j max(x_j / x_i, y_j / y_i) (Moulton and Jiang, ICDM 2018). If no shingle repeats
within a text, it is the ordinary Jaccard similarity. Signatures use ProbMinHash (Ertl, TKDE 2020).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillbook.llm.batches import (
    RaggedArray,
    as_list,
    dictionary_encode,
    concat_ranges,
    prefix_sums,
)
from tillbook.llm.words import split_words

# The increment and the multipliers of the SplitMix64 generator.
GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Once few shingles remain active, each samples several arrivals per iteration.
ARRIVALS_PER_STEP = 2**16


class Shingles(NamedTuple):
    """The distinct shingle hashes of each text in ascending order, with their weights."""

    hashes: RaggedArray
    weights: np.ndarray

    def of_text(self, row: int) -> slice:
        """Return the slice that selects one text's hashes and weights."""
        return slice(*self.hashes.bounds[row : row + 2])

    def shares(self) -> np.ndarray:
        """Return the weights normalised to sum to 1 within each text."""
        return self.weights / np.repeat(
            self.hashes.sums(self.weights), self.hashes.sizes
        )


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build shingles of ``width`` lower-cased words, weighted by 1 + ln(count in the text).

    A text with fewer words, including an empty one, is padded to form a single shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    word_ids, vocabulary = dictionary_encode(words.values)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(vocabulary)), np.uint64
    )

    padded_sizes = np.maximum(words.sizes, width)
    offsets = prefix_sums(padded_sizes)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.sizes)] = word_hashes[word_ids]
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        window_hashes = _mix64(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )

    windows = RaggedArray.sized(
        window_hashes[concat_ranges(offsets[:-1], padded_sizes - width + 1)],
        padded_sizes - width + 1,
    )
    for start, end in zip(windows.bounds, windows.bounds[1:]):
        windows.values[start:end].sort()
    is_run_start = np.ones(len(windows.values) + 1, bool)
    is_run_start[1:-1] = windows.values[1:] != windows.values[:-1]
    is_run_start[windows.bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    hashes = RaggedArray(
        windows.values[run_starts[:-1]], np.searchsorted(run_starts, windows.bounds)
    )
    return Shingles(hashes, 1 + np.log(np.diff(run_starts)))


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``size`` bytes for each text.

    Two signatures match at a given byte with probability equal to the texts' similarity, apart
    from random collisions.

    Every shingle is a Poisson process, seeded by its hash, with its weight as the rate. Each
    arrival goes to a random register of the text, which keeps the shingle that arrived first. A
    shingle is dropped once it can no longer update any register, usually after a few arrivals.
    """
    n_texts = len(shingles.hashes.sizes)
    min_times = np.full(n_texts * size, np.inf)
    register_hashes = np.zeros(n_texts * size, np.uint64)
    seeds = shingles.hashes.values
    rates = shingles.weights
    text_indices = shingles.hashes.owners()
    last_times, n_sampled = np.zeros(len(seeds)), 0
    while len(seeds):
        step = max(1, min(n_sampled // 2, ARRIVALS_PER_STEP // len(seeds)))
        counters = np.arange(n_sampled + 1, n_sampled + step + 1, dtype=np.uint64)
        random_bits = _mix64(GAMMA * counters[:, None] + seeds)
        intervals = (
            -np.log(((random_bits >> 24).astype(np.float64) + 0.5) / 2**40) / rates
        )
        intervals[0] += last_times
        times = np.cumsum(intervals, axis=0)
        registers = text_indices * size + (
            (random_bits & 0xFFFFFF).astype(np.int64) * size >> 24
        )

        np.minimum.at(min_times, registers.ravel(), times.ravel())
        is_earliest = min_times[registers] == times
        register_hashes[registers[is_earliest]] = np.broadcast_to(seeds, times.shape)[
            is_earliest
        ]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, size).max(axis=1)[text_indices]
        )
        seeds = seeds[active]
        rates = rates[active]
        text_indices = text_indices[active]
        last_times = times[-1][active]
        n_sampled = n_sampled + step
    salts = np.arange(size, dtype=np.uint64)
    return _mix64(register_hashes.reshape(n_texts, size) ^ salts).astype(np.uint8)


def similarity(shingles: Shingles, left_row: int, right_row: int) -> float:
    """Compute the exact probability Jaccard similarity of two texts."""
    left = shingles.of_text(left_row)
    right = shingles.of_text(right_row)
    hashes = shingles.hashes.values
    _, left_idx, right_idx = np.intersect1d(
        hashes[left], hashes[right], True, return_indices=True
    )
    x = shingles.weights[left][left_idx]
    y = shingles.weights[right][right_idx]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    # In x / y order, the maximum is the y term up to the current shingle and the x term after it.
    x_sums = shingles.weights[left].sum() - np.cumsum(x)
    y_sums = shingles.weights[right].sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_sums / x + y_sums / y)))


class SimilarityUpperBounds:
    """Upper bounds on the similarity of one text to many, much cheaper than the exact values.

    If the shared shingles make up fractions a and b of two texts' weights, their similarity is at
    most 1 / (1 / a + 1 / b - 1). The bound is exact if no shingle repeats.
    """

    def __init__(self, shingles: Shingles):
        self._shingles = shingles
        self._shares = shingles.shares()
        self._codes, distinct_hashes = dictionary_encode(shingles.hashes.values)
        self._spread = np.zeros(len(distinct_hashes))

    def between(self, query_row: int, candidate_rows: np.ndarray) -> np.ndarray:
        """Return the upper bound between ``query_row`` and each of ``candidate_rows``."""
        query_slice = self._shingles.of_text(query_row)
        bounds = self._shingles.hashes.bounds
        sizes = bounds[candidate_rows + 1] - bounds[candidate_rows]
        candidate_indices = RaggedArray.sized(
            concat_ranges(bounds[candidate_rows], sizes), sizes
        )
        self._spread[self._codes[query_slice]] = self._shares[query_slice]
        query_weights = self._spread[self._codes[candidate_indices.values]]
        self._spread[self._codes[query_slice]] = 0
        a = candidate_indices.sums(query_weights)
        b = candidate_indices.sums(
            self._shares[candidate_indices.values] * (query_weights > 0)
        )
        return a * b / np.maximum(a + b - a * b, np.finfo(float).tiny)


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MULTIPLIERS[1]
    return values ^ (values >> 31)

"""Weighted word shingle sets and their exact similarity.

The measure is the probability Jaccard index (Moulton and Jiang, "Maximally consistent sampling
and the Jaccard index of probability distributions", 2018). With equal weights it is the ordinary
Jaccard index.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from commitloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    rolling_hash,
    run_offsets,
)
from commitloom.llm.texts import Words

SHINGLE_BITS = 48
MATRIX_CELLS = 1 << 20
# Lets a similarity equal to the threshold pass despite floating-point rounding.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class ShingleSets:
    """A ragged array of sorted shingle hashes with their weights. No set is empty."""

    offsets: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def part(self, start: int, end: int) -> "ShingleSets":
        """Return the sets in the index range ``[start, end)``."""
        value_slice = slice(self.offsets[start], self.offsets[end])
        offsets = self.offsets[start : end + 1] - value_slice.start
        return ShingleSets(
            offsets, self.shingles[value_slice], self.weights[value_slice]
        )

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.offsets)

    def shares(self) -> np.ndarray:
        """Return the weights normalized to sum to one within each set."""
        return self.weights / np.add.reduceat(self.weights, self.offsets[:-1]).repeat(
            self.sizes()
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each set's shingles and weights."""
        entry_hashes = mix64(mix64(self.shingles) ^ self.weights.view(np.uint64))
        return np.add.reduceat(entry_hashes, self.offsets[:-1]).view(np.int64)

    def similarity(self, i: int, j: int) -> float:
        """Compute the exact similarity of the sets at indices ``i`` and ``j``."""
        left = self.part(i, i + 1)
        right = self.part(j, j + 1)
        positions = right.shingles.searchsorted(left.shingles)
        is_shared = right.shingles.take(positions, mode="clip") == left.shingles
        x = left.weights[is_shared]
        y = right.weights[positions[is_shared]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        # Relative to a given shingle's weights, x dominates for later shingles and y for earlier ones.
        x_suffix_sum = left.weights.sum() - x.cumsum() + x
        y_prefix_sum = right.weights.sum() - y.sum() + y.cumsum() - y
        return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))

    def upper_bounds(self) -> np.ndarray:
        """Compute pairwise upper bounds on similarity. The bounds are exact for equal weights."""
        _, shingle_ids, set_counts = np.unique(
            self.shingles, return_inverse=True, return_counts=True
        )
        is_shared = set_counts[shingle_ids] > 1
        rows = parent_row_indices(self.sizes())[is_shared]
        weights = self.shares()[is_shared]
        columns = (np.cumsum(set_counts > 1) - 1)[shingle_ids[is_shared]]
        n_columns = np.count_nonzero(set_counts > 1)
        width = max(1, min(n_columns, MATRIX_CELLS // len(self)))
        containment = np.full((len(self), len(self)), TOLERANCE)
        for start in range(0, n_columns, width):
            in_chunk = (columns >= start) & (columns < start + width)
            matrix = np.zeros((len(self), width))
            matrix[rows[in_chunk], columns[in_chunk] - start] = weights[in_chunk]
            containment += matrix @ np.sign(matrix).T
        return 1 / (1 / containment + 1 / containment.T - 1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and threshold settings for near-duplicate detection.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words, including an empty one, yields a single shingle. If ``weighted``, a
    shingle that occurs n times has weight 1 + ln n, so repetition counts but no phrase dominates.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    weighted: bool = False

    def sets_of_texts(self, texts: pa.Array) -> ShingleSets:
        """Build the shingle set of each text in a block."""
        words = Words(texts)
        return self.sets(words.hashes(), words.counts)

    def sets(self, word_hashes: np.ndarray, n_words: np.ndarray) -> ShingleSets:
        """Build shingle sets for consecutive passages whose lengths are given by ``n_words``."""
        n_shingles = np.maximum(n_words - self.shingle_words, 0) + 1
        padded_offsets = lengths_to_offsets(n_shingles + self.shingle_words - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes
        hashes = mix64(
            rolling_hash(padded, self.shingle_words)[
                concat_ranges(padded_offsets[:-1], n_shingles)
            ]
        )

        # Pack the passage index into the high bits, so one sort handles as many sets as they can index.
        keys = (
            parent_row_indices(n_shingles).view(np.uint64) << SHINGLE_BITS
            | hashes >> 64 - SHINGLE_BITS
        )
        offsets = lengths_to_offsets(n_shingles)
        for chunk in np.split(keys, offsets[:: 1 << 64 - SHINGLE_BITS]):
            chunk.sort()
        runs = run_offsets(keys)
        weights = 1 + np.log(np.diff(runs)) if self.weighted else np.ones(len(runs) - 1)
        shingles = keys[runs[:-1]] & (1 << SHINGLE_BITS) - 1
        return ShingleSets(runs.searchsorted(offsets), shingles, weights)

    def links(self, sets: ShingleSets, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield verified edges that form a spanning forest over the labels with similar sets."""
        is_candidate = labels[:, None] < labels
        if len(sets) > 2:
            is_candidate &= sets.upper_bounds() >= self.threshold - TOLERANCE
        components = labels.copy()
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            candidates = np.flatnonzero(is_candidate[i] & (components != components[i]))
            for j in candidates:
                is_disconnected = components[j] != components[i]
                if (
                    is_disconnected
                    and sets.similarity(i, j) >= self.threshold - TOLERANCE
                ):
                    components[components == components[j]] = components[i]
                    yield labels[i], labels[j]

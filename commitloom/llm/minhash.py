"""MinHash signatures of shingle sets and banding for locality-sensitive hashing (LSH)."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from commitloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    parent_row_indices,
    to_struct_array,
)
from commitloom.llm.shingles import ShingleSets

LOW_32_MASK = 0xFFFFFFFF
SKETCH_TYPE = "STRUCT<start: BIGINT, end: BIGINT, item: BIGINT, size: BIGINT, buckets: ARRAY<BIGINT>>"


def minhash(sets: ShingleSets, n_hashes: int) -> np.ndarray:
    """Compute MinHash signatures, whose per-hash collision probability is the Jaccard index."""
    values = sets.shingles.astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = [
        np.minimum.reduceat(values * multiplier, sets.offsets[:-1])
        for multiplier in multipliers
    ]
    return np.column_stack(min_hashes)


def prob_minhash(sets: ShingleSets, n_hashes: int) -> np.ndarray:
    """Compute ProbMinHash signatures of weighted sets (Ertl, "ProbMinHash", 2020).

    The per-hash collision probability is the probability Jaccard index of the sets.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each arrival
    is assigned to a random register, which keeps the shingle with the earliest arrival. A shingle
    is dropped once its arrival time exceeds all registers of its set, usually after one arrival.
    All active shingles advance together, generating arrivals in batches of increasing size.
    """
    # Time is in the high bits and the shingle in the low bits, so the minimum is the earliest.
    registers = np.full((len(sets), n_hashes), np.iinfo(np.uint64).max)
    shingles = sets.shingles
    rows = parent_row_indices(sets.sizes())
    mean_intervals = (1 / sets.weights).astype(np.float32)
    last_times = np.zeros_like(mean_intervals)
    n_arrivals = 0
    while len(shingles):
        batch_size = max(1, n_arrivals // 2)
        arrivals = (
            np.arange(n_arrivals, n_arrivals + batch_size, dtype=np.uint64)[:, None] + 1
        )
        random_bits = mix64(shingles + arrivals * GOLDEN_GAMMA)
        uniform = ((random_bits >> 41).astype(np.float32) + 0.5) / 2**23
        times = last_times - np.log(uniform).cumsum(axis=0) * mean_intervals
        register_indices = ((random_bits & LOW_32_MASK) * n_hashes >> 32).view(np.int64)
        entries = times.view(np.uint32).astype(np.uint64) << 32 | shingles & LOW_32_MASK
        np.minimum.at(
            registers.ravel(),
            (rows * n_hashes + register_indices).ravel(),
            entries.ravel(),
        )

        active = np.flatnonzero(entries[-1] < registers.max(axis=1)[rows])
        shingles = shingles[active]
        rows = rows[active]
        mean_intervals = mean_intervals[active]
        last_times = times[-1, active]
        n_arrivals = n_arrivals + batch_size
    return registers & LOW_32_MASK


class Bands(NamedTuple):
    """LSH banding with ``count`` bands of ``rows`` hashes each. Matching bands share a bucket."""

    rows: int
    count: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> "Bands":
        """Return the most selective banding that reaches ``recall`` for pairs at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            collision_prob = min(threshold**rows, recall)
            bands = cls(
                rows, math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
            )
            if bands.n_hashes <= max_hashes:
                return bands
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}."
        )

    @property
    def n_hashes(self) -> int:
        return self.rows * self.count

    def sketches(
        self,
        sets: ShingleSets,
        signatures: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> pa.Array:
        """Build a ``SKETCH_TYPE`` struct from each passage's shingles, signature and byte range."""
        buckets = mix64(np.arange(self.count, dtype=np.uint64) + GOLDEN_GAMMA)
        for row in range(self.rows):
            buckets = mix64(buckets + signatures[:, row :: self.rows])
        return to_struct_array(
            start=start,
            end=end,
            item=sets.fingerprints(),
            size=sets.sizes(),
            buckets=to_list_array(
                self.count * np.arange(len(sets) + 1), buckets.ravel().view(np.int64)
            ),
        )

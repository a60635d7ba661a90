"""A single island of a grouping genetic algorithm for bin packing.

Each gene is a whole bin (Falkenauer, "A hybrid grouping genetic algorithm for bin packing", 1996).
A packing is an array that maps each item to a bin ID. Bin IDs are contiguous and start at 0.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

POPULATION = 4
INJECTED_BINS = 4
DISSOLVED_BINS = 24
# Maximum free space that a pair of items may leave when chosen to complete a bin.
PAIR_SLACK = 4


class Island:
    """Seeded genetic search over packings of items with the given lengths."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)
        n_large = np.count_nonzero(2 * self._lengths > capacity)
        self._fewest_bins = max(1, n_large, -(-self._lengths.sum() // capacity))

    def founders(self) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomized tight packings.

        Including best-fit decreasing guarantees that the result is never worse than that baseline.
        """
        all_items = np.ones(len(self._lengths), bool)
        baseline = self.best_fit(np.zeros(len(all_items), np.int64), all_items)
        return [
            baseline,
            *(self._refill(baseline, all_items) for _ in range(POPULATION - 1)),
        ]

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count plus a fractional penalty for fragmented free space."""
        utilization = 1 - self._room(packing) / self._capacity
        return len(utilization) + (1 - np.mean(utilization**2)) / 2

    def evolve(self, population: list[np.ndarray], n_children: int) -> list[np.ndarray]:
        """Evolve the population and return the best packings in ascending order of cost.

        Runs ``n_children`` iterations, stopping early if the bin count reaches its lower bound.
        """
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_children):
            best_costs = sorted(by_cost)[:POPULATION]
            if int(best_costs[0]) == self._fewest_bins:
                break
            by_cost = {cost: by_cost[cost] for cost in best_costs}
            parent_cost = min(self._random.choice(best_costs, 3))
            donor_cost = self._random.choice(best_costs)
            child = self.crossover(by_cost[parent_cost], by_cost[donor_cost])
            mutant = self._mutate(min(child, by_cost[parent_cost], key=self.cost))
            by_cost |= {self.cost(packing): packing for packing in (child, mutant)}
        return [by_cost[cost] for cost in sorted(by_cost)[:POPULATION]]

    def crossover(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting donor bins that pack items more tightly than the parent.

        The injected items would appear twice, so the parent's bins that contain them are removed
        and the remaining items of those bins are reinserted by best fit.
        """
        gain = np.maximum(self._room(parent)[parent] - self._room(donor)[donor], 0)
        if not gain.any():
            return parent
        donor_bins = self._random.choice(donor, INJECTED_BINS, p=gain / gain.sum())
        is_injected = _in_bins(donor, donor_bins)
        is_displaced = _in_bins(parent, parent[is_injected]) & ~is_injected
        return self.best_fit(
            np.where(is_injected, parent.max() + 1 + donor, parent), is_displaced
        )

    def best_fit(self, packing: np.ndarray, is_displaced: np.ndarray) -> np.ndarray:
        """Reinsert displaced items, longest first, each into the fullest bin with enough space."""
        packing, is_placed = packing.copy(), ~is_displaced
        packing[is_placed] = _renumber_bins(packing[is_placed])
        free_space = self._capacity - np.bincount(
            packing[is_placed], self._lengths[is_placed]
        ).astype(int)
        items = np.flatnonzero(is_displaced)
        items = items[np.argsort(-self._lengths[items], kind="stable")]
        usable_bins = np.flatnonzero(
            free_space >= self._lengths[items].min(initial=self._capacity)
        )
        open_bins = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        n_bins = len(free_space)
        for item, length in zip(items.tolist(), self._lengths[items].tolist()):
            index = bisect_left(open_bins, (length,))
            if index == len(open_bins):
                open_bins.append((self._capacity, n_bins))
                n_bins += 1
            remaining, bin_id = open_bins.pop(index)
            packing[item] = bin_id
            insort(open_bins, (remaining - length, bin_id))
        return packing

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack a sample of bins, some drawn in proportion to free space and some uniformly."""
        free_space = self._room(packing) + 1e-9
        underfilled_bins = self._random.choice(
            len(free_space), DISSOLVED_BINS, p=free_space / free_space.sum()
        )
        random_bins = self._random.choice(len(free_space), DISSOLVED_BINS)
        return self._refill(
            packing, _in_bins(packing, np.r_[underfilled_bins, random_bins])
        )

    def _refill(self, packing: np.ndarray, is_displaced: np.ndarray) -> np.ndarray:
        items = self._random.permutation(np.flatnonzero(is_displaced))
        unplaced = _UnplacedItems(
            items.tolist(), self._lengths[items].tolist(), self._capacity
        )
        packing, bin_id, max_fraction = (
            packing.copy(),
            int(packing.max()),
            self._random.uniform(0.5, 0.75),
        )
        while unplaced:
            bin_id = bin_id + 1
            free_space = self._capacity
            length = unplaced.longest(self._capacity)
            while length >= 0:
                packing[unplaced.take(length)] = bin_id
                free_space -= length
                length = unplaced.next_for(free_space, max_fraction)
        return _renumber_bins(packing)

    def _room(self, packing: np.ndarray) -> np.ndarray:
        return self._capacity - np.bincount(packing, self._lengths)


class _UnplacedItems:
    """Unplaced items indexed by length, with bitsets for fast lookup of pairs with a given sum."""

    def __init__(self, items: list[int], lengths: list[int], capacity: int):
        self._capacity = capacity
        self._by_length = defaultdict(list)
        for item, length in zip(items, lengths):
            self._by_length[length].append(item)
        self._present = sum(1 << length for length in self._by_length)
        self._mirrored = sum(1 << capacity - length for length in self._by_length)

    def __bool__(self) -> bool:
        return bool(self._present)

    def longest(self, free_space: int) -> int:
        """Return the largest available length that fits in ``free_space``, or -1 if none does."""
        return (self._present & (2 << free_space) - 1).bit_length() - 1

    def next_for(self, free_space: int, max_fraction: float) -> int:
        """Return the length of the next item to place, or -1 if none fits.

        Prefers an item from a pair that fills the space better than any single item, taking at
        most ``max_fraction`` of the pair's total length. Falls back to the longest item that fits.
        """
        longest = self.longest(free_space)
        for total in range(free_space, max(longest, free_space - PAIR_SLACK - 1), -1):
            pair_mask = self._present & self._mirrored >> self._capacity - total
            if pair_mask and total % 2 == 0 and len(self._by_length[total // 2]) == 1:
                pair_mask ^= 1 << total // 2
            if pair_mask:
                return (
                    pair_mask & (2 << int(max_fraction * total)) - 1
                ).bit_length() - 1
        return longest

    def take(self, length: int) -> int:
        """Remove and return an item of the given length."""
        if len(self._by_length[length]) == 1:
            self._present ^= 1 << length
            self._mirrored ^= 1 << self._capacity - length
        return self._by_length[length].pop()


def _in_bins(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return np.bincount(bins, minlength=packing.max() + 1)[packing] > 0


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

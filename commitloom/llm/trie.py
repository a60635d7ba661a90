"""Kneser-Ney estimation and Elias-Fano trie storage for one shard of a trigram model.

A trigram is the word ids ``before, middle, word``. The trie is rooted at the middle word, so that a
trigram is colocated with the bigram it backs off to:

    middles -+- pairs (middle, word)
             +- contexts (before, middle) --- trigrams

Instead of its word's id, a trigram stores the word's rank among the successors of the middle word,
which is much smaller (Pibiri and Venturini, "Handling massive n-gram datasets efficiently", 2019).
Each node has a one-byte cost: a probability or backoff weight quantized on a fixed log scale.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from commitloom.llm.arrays import lengths_to_offsets, run_offsets
from commitloom.llm.elias_fano import EliasFano, encode
from commitloom.llm.storage import create, memory_map_file

COSTS_PER_DECADE = 16

NO_WORD = 0
# Trie levels. The last three are also bit flags that select the terms of a cost.
MIDDLE, PAIR, CONTEXT, TRIGRAM = 0, 1, 2, 4


def quantize_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Quantize probabilities to one-byte costs on a -log10 scale."""
    return (
        np.rint(-COSTS_PER_DECADE * np.log10(probabilities))
        .clip(0, 255)
        .astype(np.uint8)
    )


class TrieLevel:
    """The nodes of one trie level, sorted by parent and then by symbol.

    ``pointers`` holds the offset of each parent's first child. ``keys`` starts with 0, followed by
    each node's symbol + 1 + the last key under the preceding parents, so it is strictly increasing.
    """

    def __init__(self, pointers: pa.Buffer, keys: pa.Buffer, costs: pa.Buffer):
        self.pointers = EliasFano(pointers)
        self._keys = EliasFano(keys)
        self.costs = np.frombuffer(costs, np.uint8)

    @staticmethod
    def encoded(
        n_parents: int,
        parents: np.ndarray,
        symbols: np.ndarray,
        probabilities: np.ndarray,
    ) -> dict[str, bytes]:
        pointers = lengths_to_offsets(np.bincount(parents, minlength=n_parents))
        keys = np.concatenate(([0], symbols + 1))
        keys[1:] += lengths_to_offsets(keys[pointers[1:]] * (np.diff(pointers) > 0))[
            parents
        ]
        costs = quantize_probabilities(probabilities).tobytes()
        return {"pointers": encode(pointers), "keys": encode(keys), "costs": costs}

    def find(
        self, parents: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each (parent, symbol) and return the matched input indices and child nodes."""
        runs = run_offsets(parents)
        parents = parents[runs[:-1]]
        run_lengths = np.diff(runs)
        keys = self._keys[self.pointers[parents]].repeat(run_lengths) + symbols + 1
        positions = self._keys.successor(keys)
        matches = np.flatnonzero(
            positions <= self.pointers[parents + 1].repeat(run_lengths)
        )
        matches = matches[self._keys[positions[matches]] == keys[matches]]
        return matches, positions[matches] - 1


class Trie(NamedTuple):
    """The trie levels of a shard, as views of its memory-mapped file."""

    middles: TrieLevel
    pairs: TrieLevel
    contexts: TrieLevel
    trigrams: TrieLevel

    @classmethod
    def open(cls, path: str) -> "Trie":
        levels = pa.ipc.open_file(memory_map_file(path)).get_batch(0)
        return cls(
            *(
                TrieLevel(*(field.as_buffer() for field in row))
                for row in zip(*levels.columns)
            )
        )

    def costs(
        self,
        before: np.ndarray,
        middle: np.ndarray,
        word: np.ndarray,
        unigram_cost: np.ndarray,
        term_mask: np.ndarray,
    ) -> np.ndarray:
        """Sum the cost terms selected by ``term_mask`` for each trigram, given its unigram cost.

        The full cost has three terms: the bigram cost of the word given the middle word (PAIR),
        the backoff weight of its CONTEXT, and the correction to both for an observed TRIGRAM.
        """
        runs = run_offsets(middle)
        roots = np.full(len(runs) - 1, -1)
        root_matches, nodes = self.middles.find(np.zeros_like(roots), middle[runs[:-1]])
        roots[root_matches] = nodes
        roots = roots.repeat(np.diff(runs))
        rows = np.flatnonzero(roots >= 0)
        roots = roots[rows]

        pair_cost = unigram_cost.copy()
        ranks = np.full(len(rows), -1)
        pair_cost[rows] += self.middles.costs[roots]
        pair_matches, pairs = self.pairs.find(roots, word[rows])
        pair_cost[rows[pair_matches]] = self.pairs.costs[pairs]
        ranks[pair_matches] = pairs - self.pairs.pointers[roots[pair_matches]]

        context_cost, trigram_cost = np.zeros((2, len(word)), np.int64)
        context_matches, contexts = self.contexts.find(roots, before[rows])
        rows = rows[context_matches]
        ranks = ranks[context_matches]
        context_cost[rows] = self.contexts.costs[contexts]

        candidates = np.flatnonzero(ranks >= 0)
        trigram_matches, trigrams = self.trigrams.find(
            contexts[candidates], ranks[candidates]
        )
        rows = rows[candidates[trigram_matches]]
        trigram_cost[rows] = (
            self.trigrams.costs[trigrams] - pair_cost[rows] - context_cost[rows]
        )

        costs_by_term = {PAIR: pair_cost, CONTEXT: context_cost, TRIGRAM: trigram_cost}
        return sum(
            cost * (term_mask & term > 0) for term, cost in costs_by_term.items()
        )


class Tally(NamedTuple):
    """Summed counts (``total``) and distinct counts (``kinds``) for a level's sorted ``keys``."""

    keys: np.ndarray
    total: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, parents: np.ndarray, counts: np.ndarray) -> "Tally":
        sums = (
            np.bincount(parents, weights, len(keys)) for weights in (counts, counts > 0)
        )
        return cls(keys, *(column.astype(np.int64) for column in sums))


class ShardCounts:
    """Aggregated trigram counts for a shard.

    Pairs use continuation counts: the number of distinct preceding words. A row with NO_WORD at
    either end adds no count; it only creates nodes for its remaining words.
    """

    def __init__(
        self,
        before: np.ndarray,
        middle: np.ndarray,
        word: np.ndarray,
        unigram_cost: np.ndarray,
        count: np.ndarray,
    ):
        self._middles, root = np.unique(middle, return_inverse=True)
        self._n_ids = max(before.max(initial=0), word.max(initial=0)) + 1
        has_word = word != NO_WORD
        has_before = before != NO_WORD
        root *= self._n_ids
        pairs, pair_idx = np.unique((root + word)[has_word], return_inverse=True)
        contexts, context_idx = np.unique(
            (root + before)[has_before], return_inverse=True
        )
        self._word_costs = np.zeros(len(pairs), np.uint8)
        self._word_costs[pair_idx] = unigram_cost[has_word]

        trigram_keys = (
            context_idx[has_word[has_before]] * len(pairs)
            + pair_idx[has_before[has_word]]
        )
        trigrams, trigram_idx = np.unique(trigram_keys, return_inverse=True)
        self._context, self._pair = np.divmod(trigrams, max(1, len(pairs)))
        self._counts = np.bincount(trigram_idx, count[has_word & has_before])

        pair_tally = Tally.of(pairs, self._pair, np.ones(len(trigrams)))
        roots = np.arange(len(self._middles)) * self._n_ids
        self._tallies = {
            MIDDLE: Tally.of(roots, pairs // self._n_ids, pair_tally.total),
            PAIR: pair_tally,
            CONTEXT: Tally.of(contexts, self._context, self._counts),
        }

    def tallies(self, level: int) -> pa.Table:
        """Return this shard's partial counts for a level, keyed by ``middle`` and ``other``."""
        keys, total, n_distinct = self._tallies[level]
        root, other = np.divmod(keys, self._n_ids)
        columns = (
            np.full(len(keys), level),
            self._middles[root],
            other,
            total,
            n_distinct,
        )
        return pa.table(list(columns), ["kind", "middle", "other", "total", "kinds"])

    def adopt(self, global_counts: pa.Table) -> None:
        """Overwrite the partial counts for the given keys with their sums over all shards."""
        levels, middle, other, total, n_distinct = (
            global_counts[name].to_numpy()
            for name in ("kind", "middle", "other", "total", "kinds")
        )
        keys = self._middles.searchsorted(middle) * self._n_ids + other
        for level, tally in self._tallies.items():
            idx = tally.keys.searchsorted(keys[levels == level])
            tally.total[idx], tally.kinds[idx] = (
                total[levels == level],
                n_distinct[levels == level],
            )

    def write_trie(self, path: str, discount: float) -> int:
        """Write interpolated Kneser-Ney estimates in backoff form and return the size in bytes."""
        middles, pairs, contexts = (
            self._tallies[level] for level in (MIDDLE, PAIR, CONTEXT)
        )
        root, word = np.divmod(pairs.keys, self._n_ids)
        middle_backoff = discount * middles.kinds / middles.total
        context_backoff = discount * contexts.kinds / contexts.total
        unigram_prob = 10 ** (self._word_costs / -COSTS_PER_DECADE)
        pair_prob = (pairs.total - discount) / middles.total[root] + middle_backoff[
            root
        ] * unigram_prob
        trigram_prob = (self._counts - discount) / contexts.total[self._context]
        trigram_prob += context_backoff[self._context] * pair_prob[self._pair]

        ranks = (np.arange(len(root)) - root.searchsorted(root))[self._pair]
        n_roots = len(self._middles)
        levels = pa.RecordBatch.from_pylist(
            [
                TrieLevel.encoded(
                    1, np.zeros(n_roots, np.int64), self._middles, middle_backoff
                ),
                TrieLevel.encoded(n_roots, root, word, pair_prob),
                TrieLevel.encoded(
                    n_roots, *np.divmod(contexts.keys, self._n_ids), context_backoff
                ),
                TrieLevel.encoded(
                    len(contexts.keys), self._context, ranks, trigram_prob
                ),
            ]
        )
        with create(path) as file, pa.ipc.new_file(file, levels.schema) as writer:
            writer.write(levels)
        return levels.nbytes

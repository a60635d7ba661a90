"""Document scoring with a trigram language model trained on a whole corpus.

The model is unpruned, interpolated Kneser-Ney over add-one smoothed unigrams. It grows with the
corpus, so it is never broadcast. Instead, it is stored in a directory as many small memory-mapped
tries, and each trigram is shuffled to the trie that can score it. Trigrams are sharded by their
middle word.

To handle skew, the trigrams of a frequent middle word are salted across as many shards as needed.
Its pairs and contexts are salted the same way, as trigrams with one word missing, and scoring
queries these three cost terms separately. The counts needed for smoothing are aggregated across
shards, so scores do not depend on the sharding.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitloom.functions.sql import exprs
from commitloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    run_offsets,
)
from commitloom.llm.frames import stored
from commitloom.llm.packets import (
    PACKETS_SCHEMA,
    MAX_BATCH_ROWS,
    PacketRouter,
    partition_by_address,
    unpack_by_address,
    pack,
    unpack_all,
)
from commitloom.llm.storage import create_directory, qualify_path
from commitloom.llm.trie import (
    CONTEXT,
    COSTS_PER_DECADE,
    MIDDLE,
    NO_WORD,
    PAIR,
    TRIGRAM,
    ShardCounts,
    Trie,
    quantize_probabilities,
)
from commitloom.llm.vocabulary import (
    TokenBlock,
    iter_token_blocks,
    count_words,
    encoded,
    build_token_blocks,
)
from commitloom.operators.joins import union_by_name
from commitloom.sources.scratch import materialize
from commitloom.sources.tables import publish, read_table

COUNTS_SCHEMA = "kind BIGINT, middle BIGINT, other BIGINT, total BIGINT, kinds BIGINT, address BIGINT"
PARTIAL_COSTS_SCHEMA = "block BIGINT, rows ARRAY<INT>, costs ARRAY<BIGINT>"
COSTS_SCHEMA = "block BIGINT, row BIGINT, cost BIGINT"
UNIGRAM_SCORES_SCHEMA = """block BIGINT, row BIGINT, doc_id BIGINT, is_training BOOLEAN,
    n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, base_score DOUBLE"""


class Model(NamedTuple):
    """The model's location and the summary statistics that every task needs."""

    folder: str
    n_tokens: int
    n_words: int
    shard_tokens: int

    @property
    def n_shards(self) -> int:
        return self.n_tokens // self.shard_tokens + 1

    def trie_path(self, shard: int) -> str:
        return f"{self.folder}/trie-{shard:08d}.arrow"

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return the add-one smoothed unigram probabilities for the given word counts."""
        return (counts + 1) / (self.n_tokens + self.n_words + 1)

    def spread(self, counts: np.ndarray) -> np.ndarray:
        """Return the number of shards each middle word is salted across, given its count."""
        return 2 * counts // self.shard_tokens + 1

    def first_shards(self, ids: np.ndarray) -> np.ndarray:
        """Return the start of each middle word's range of consecutive shards."""
        return (mix64(ids.view(np.uint64)) % self.n_shards).view(np.int64)

    def shards(
        self,
        block: TokenBlock,
        before: np.ndarray,
        middle: np.ndarray,
        word: np.ndarray,
    ) -> np.ndarray:
        """Return the shard for each of the given trigrams in a block."""
        ids = block.words.view(np.uint64)
        spread = self.spread(block.counts)
        shards = self.first_shards(block.words)[middle]
        salted = np.flatnonzero((spread > 1)[middle])
        salt = (
            mix64(ids[before[salted]] * GOLDEN_GAMMA + ids[word[salted]]) >> 1
        ).view(np.int64)
        shards[salted] = (
            shards[salted] + salt % spread[middle[salted]]
        ) % self.n_shards
        return shards


@stored
def train_and_score(
    documents: DataFrame,
    is_training: Column,
    folder: str,
    discount: float = 0.75,
    shard_tokens: int = 500_000,
) -> DataFrame:
    """Train a model on the ``is_training`` rows, save it to a new directory and score all rows.

    Returns one row per input row with ``doc_id``, ``is_training``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, and the log10 probability of the whole text under
    add-one unigrams (``base_score``) and under the trigram model (``score``).

    A null or empty text consists of only the end token. Duplicate rows are counted every time they
    occur. If there are no training rows, both scores are 0.
    """
    spark = documents.sparkSession
    folder = create_directory(spark, folder)
    corpus = _build_vocabulary_and_encode(documents, is_training, folder, shard_tokens)
    model_stats = read_table(spark, f"{folder}/vocabulary").selectExpr(
        "sum(n_tokens) AS n_tokens",
        "sum(n_words) AS n_words",
        f"{shard_tokens} AS shard_tokens",
    )
    model = Model(folder, *model_stats.first())
    publish(_build_tries(corpus, model, discount), f"{folder}/shards")
    publish(model_stats, f"{folder}/figures")
    return _score_corpus(corpus, model)


@stored
def score(documents: DataFrame, folder: str) -> DataFrame:
    """Score documents with the model saved in ``folder``. Output is as for ``train_and_score``."""
    spark = documents.sparkSession
    model = Model(
        qualify_path(spark, folder), *read_table(spark, f"{folder}/figures").first()
    )
    return _score_corpus(_encode_with_vocabulary(documents, model), model)


@stored
def _build_vocabulary_and_encode(
    documents: DataFrame, is_training: Column, folder: str, part_words: int
) -> DataFrame:
    corpus = materialize(build_token_blocks(documents, is_training))
    vocabulary = publish(count_words(corpus, part_words), f"{folder}/vocabulary")
    return encoded(corpus, vocabulary, part_words)


@stored
def _encode_with_vocabulary(documents: DataFrame, model: Model) -> DataFrame:
    corpus = materialize(build_token_blocks(documents, F.lit(False)))
    vocabulary = read_table(documents.sparkSession, f"{model.folder}/vocabulary")
    return encoded(corpus, vocabulary, model.shard_tokens)


@stored
def _build_tries(corpus: DataFrame, model: Model, discount: float) -> DataFrame:
    def write_shard(packets: pa.Table, global_counts: pa.Table) -> pa.Table:
        shard = packets["address"][0].as_py()
        counts = ShardCounts(*unpack_all(packets))
        counts.adopt(global_counts)
        n_bytes = counts.write_trie(model.trie_path(shard), discount)
        return pa.table({"shard": [shard], "n_bytes": [n_bytes]})

    empty_packet = F.lit(pack(*np.empty((5, 0), np.int64)))
    all_shards = corpus.sparkSession.range(model.n_shards).select("id", empty_packet)
    packets = (
        _count_training_trigrams(corpus, model, min_spread=1)
        .union(all_shards)
        .groupBy("address")
    )
    global_counts = _cross_shard_counts(corpus, model).groupBy("address")
    return packets.cogroup(global_counts).applyInArrow(
        write_shard, "shard BIGINT, n_bytes BIGINT"
    )


@stored
def _cross_shard_counts(corpus: DataFrame, model: Model) -> DataFrame:
    """Return, for each shard, the global counts of the keys it shares with other shards."""

    def compute_local_counts(packets: pa.Table) -> pa.Table:
        counts = ShardCounts(*unpack_all(packets))
        local_counts = pa.concat_tables(map(counts.tallies, (MIDDLE, PAIR, CONTEXT)))
        return local_counts.append_column(
            "address", pa.repeat(packets["address"][0], len(local_counts))
        )

    def sum_across_shards(partial_counts: DataFrame) -> DataFrame:
        # Each window partition has at most one row per shard.
        window = "OVER (PARTITION BY kind, middle, other)"
        return partial_counts.selectExpr(
            *("kind", "middle", "other", "address"),
            *(f"sum({name}) {window} AS {name}" for name in ("total", "kinds")),
            f"count(*) {window} > 1 AS is_shared",
            f"kind = {PAIR} AND min(address) {window} = address AS is_first",
        )

    salted_packets = _count_training_trigrams(corpus, model, min_spread=2).groupBy(
        "address"
    )
    summed_counts = materialize(
        sum_across_shards(
            salted_packets.applyInArrow(compute_local_counts, COUNTS_SCHEMA)
        )
    )
    middle_counts = (
        summed_counts.filter(f"kind <> {CONTEXT}")
        .groupBy(*exprs(f"{MIDDLE}L AS kind", "middle", "0L AS other", "address"))
        .agg(
            *exprs(
                "sum(if(is_first, total, 0)) AS total", "count_if(is_first) AS kinds"
            )
        )
    )
    global_counts = summed_counts.filter(f"kind <> {MIDDLE}").unionByName(
        sum_across_shards(middle_counts)
    )
    return global_counts.filter("is_shared").drop("is_shared", "is_first")


def _build_trigram_queries(
    block: TokenBlock,
    model: Model,
    positions: np.ndarray,
    may_be_unseen: np.ndarray | bool = True,
) -> tuple[np.ndarray, ...]:
    """Build the (before, middle, word, terms, position) query columns for the given tokens.

    At the start of a text, both preceding words are the end token. A trigram seen in training has
    all its cost terms in one shard.
    """
    before = np.roll(block.tokens, 2)
    before[lengths_to_offsets(block.lengths)[:-1]] = block.tokens[-1]
    is_split = (
        may_be_unseen & (model.spread(block.counts) > 1)[block.tokens[positions - 1]]
    )
    split_positions = positions[is_split]
    no_word_index = len(block.words) - 1
    terms = np.where(is_split, TRIGRAM, PAIR | CONTEXT | TRIGRAM)
    terms = np.r_[terms, np.repeat([PAIR, CONTEXT], len(split_positions))]
    positions = np.r_[positions, split_positions, split_positions]
    return (
        np.where(terms == PAIR, no_word_index, before[positions]),
        block.tokens[positions - 1],
        np.where(terms == CONTEXT, no_word_index, block.tokens[positions]),
        terms,
        positions,
    )


def _count_training_trigrams(
    corpus: DataFrame, model: Model, min_spread: int
) -> DataFrame:
    """Count each block's training trigrams and return the counts as packets addressed by shard."""
    router = PacketRouter(model.n_shards)

    def count_trigrams(block: TokenBlock) -> pa.RecordBatch:
        is_selected = (model.spread(block.counts) >= min_spread)[
            np.roll(block.tokens, 1)
        ]
        is_selected &= block.is_training.astype(bool).repeat(block.lengths)
        before, middle, word, *_ = _build_trigram_queries(
            block, model, np.flatnonzero(is_selected)
        )
        n_words = len(block.words)
        context_keys, context_indices = np.unique(
            middle * n_words + before, return_inverse=True
        )
        trigram_keys, counts = np.unique(
            context_indices * n_words + word, return_counts=True
        )
        (middle, before), word = (
            np.divmod(context_keys[trigram_keys // n_words], n_words),
            trigram_keys % n_words,
        )
        return _send_to_shards(router, model, block, (before, middle, word), counts)

    def emit_placeholders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Ensure a salted word has a node in all its shards, even those without its trigrams."""
        for _, (_, ids, counts) in unpack_by_address(batches):
            spread = model.spread(counts) * (model.spread(counts) > 1)
            shards = concat_ranges(model.first_shards(ids), spread) % model.n_shards
            padding = np.full(len(shards), NO_WORD)
            yield router.send(
                shards, padding, ids.repeat(spread), padding, padding, padding
            )

    vocabulary = read_table(corpus.sparkSession, f"{model.folder}/vocabulary")
    count_packets = corpus.mapInArrow(
        lambda batches: map(count_trigrams, iter_token_blocks(batches)), PACKETS_SCHEMA
    )
    return router.deliver(
        count_packets.union(vocabulary.mapInArrow(emit_placeholders, PACKETS_SCHEMA))
    )


def _send_to_shards(
    router: PacketRouter,
    model: Model,
    block: TokenBlock,
    trigrams: Sequence[np.ndarray],
    *extra_columns: np.ndarray,
) -> pa.RecordBatch:
    ids = (block.words[index] for index in trigrams)
    word_costs = quantize_probabilities(model.unigram(block.counts))[trigrams[-1]]
    return router.send(model.shards(block, *trigrams), *ids, word_costs, *extra_columns)


def _score_corpus(corpus: DataFrame, model: Model) -> DataFrame:
    # The queries are larger than the corpus, so score one half at a time to limit disk usage.
    halves = (corpus.filter(f"xxhash64(block) & 1 = {parity}") for parity in (0, 1))
    return (
        corpus.mapInArrow(partial(_score_unigrams, model), UNIGRAM_SCORES_SCHEMA)
        .join(
            union_by_name(*(_costs(half, model) for half in halves)).hint("merge"),
            ["block", "row"],
        )
        .withColumn("score", -F.col("cost") / COSTS_PER_DECADE)
        .drop("block", "row", "cost")
    )


@stored
def _costs(corpus: DataFrame, model: Model) -> DataFrame:
    """Compute the ``cost`` (quantized negative log probability) of each text.

    Each task pre-aggregates costs per text over the shards it handles, and the partial sums are
    then shuffled by block. A block receives at most one partial sum per query, regardless of the
    number of shards.
    """
    router = PacketRouter(model.n_shards)

    def build_query_packets(block: TokenBlock) -> pa.RecordBatch:
        # Sorting queries by middle word improves compression and trie lookup locality.
        order = np.argsort(np.roll(block.tokens, 1))
        row_indices = parent_row_indices(block.lengths)
        may_be_unseen = block.is_training[row_indices[order]] == 0
        *trigrams, terms, positions = _build_trigram_queries(
            block, model, order, may_be_unseen
        )
        text_keys = (
            np.broadcast_to(block.number, len(positions)),
            row_indices[positions],
        )
        return _send_to_shards(router, model, block, trigrams, terms, *text_keys)

    def look_up_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_trie = lru_cache(maxsize=1)(Trie.open)
        buffer = np.empty((3, 0), np.int64)
        for shard, (*query_columns, block, row) in unpack_by_address(batches):
            costs = open_trie(model.trie_path(shard)).costs(*query_columns)
            buffer = _sum_costs_by_text(*np.hstack([buffer, [block, row, costs]]))
            if buffer.shape[1] >= MAX_BATCH_ROWS:
                yield _build_partial_costs_batch(*buffer)
                buffer = buffer[:, :0]
        yield _build_partial_costs_batch(*buffer)

    def sum_partial_costs(group: pa.Table) -> pa.Table:
        rows, costs = (
            group[name].combine_chunks().flatten() for name in ("rows", "costs")
        )
        sums = np.bincount(rows.to_numpy(), costs.to_numpy()).astype(np.int64)
        block = pa.repeat(group["block"][0], len(sums))
        return pa.table({"block": block, "row": np.arange(len(sums)), "cost": sums})

    # Any task can open any trie, so the queries for a hot shard can be split across tasks.
    queries = router.deliver(
        corpus.mapInArrow(
            lambda batches: map(build_query_packets, iter_token_blocks(batches)),
            PACKETS_SCHEMA,
        )
    )
    partial_costs = partition_by_address(queries).mapInArrow(
        look_up_costs, PARTIAL_COSTS_SCHEMA
    )
    return partial_costs.groupBy("block").applyInArrow(sum_partial_costs, COSTS_SCHEMA)


def _sum_costs_by_text(
    block: np.ndarray, row: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Sum ``cost`` by (``block``, ``row``) and return the same three columns, sorted by block."""
    offsets = run_offsets(block)
    stride = row.max() + 1
    blocks, block_indices = np.unique(block[offsets[:-1]], return_inverse=True)
    encoded_keys = pa.array(
        block_indices.repeat(np.diff(offsets)) * stride + row
    ).dictionary_encode()
    text_keys = encoded_keys.dictionary.to_numpy()
    sums = np.bincount(encoded_keys.indices.to_numpy(), cost)
    order = np.argsort(text_keys)
    block_indices, row = np.divmod(text_keys[order], stride)
    return np.stack([blocks[block_indices], row, sums[order].astype(np.int64)])


def _build_partial_costs_batch(
    block: np.ndarray, row: np.ndarray, cost: np.ndarray
) -> pa.RecordBatch:
    offsets = run_offsets(block)
    rows = to_list_array(offsets, row.astype(np.int32))
    costs = to_list_array(offsets, cost)
    return pa.record_batch({"block": block[offsets[:-1]], "rows": rows, "costs": costs})


def _score_unigrams(
    model: Model, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_token_blocks(batches):
        text_starts = lengths_to_offsets(block.lengths)[:-1]
        log_probs = np.log10(model.unigram(block.counts))
        yield pa.record_batch(
            {
                "block": np.full(len(text_starts), block.number),
                "row": np.arange(len(text_starts)),
                "doc_id": block.doc_ids,
                "is_training": block.is_training.astype(bool),
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(
                    (block.counts > 0)[block.tokens], text_starts, dtype=int
                ),
                "train_tokens": np.full(len(text_starts), model.n_tokens),
                "base_score": np.add.reduceat(log_probs[block.tokens], text_starts),
            }
        )

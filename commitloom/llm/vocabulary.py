"""Count the words in a corpus and encode them as ids without broadcasting the vocabulary.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended to each text.
Tokens are identified by a 64-bit hash. Documents are stored in dictionary-encoded blocks, and only
the dictionaries are shuffled to the vocabulary partitions and back.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitloom.functions.sql import exprs
from commitloom.llm.arrays import to_list_array
from commitloom.llm.frames import DOC_ID, TEXT, stored
from commitloom.llm.packets import (
    PACKETS_SCHEMA,
    PacketRouter,
    pack,
    unpack,
    unpack_all,
)
from commitloom.llm.texts import Words, iter_block_slices

BLOCK_BYTES = 4 << 20
END_HASH = 0
# Block ids have large, regular gaps. Taking them modulo a prime avoids partition skew.
SCATTER = 1_000_000_007

BLOCKS_SCHEMA = "doc_ids ARRAY<BIGINT>, texts BINARY, words BINARY, tokens BINARY"
VOCABULARY_SCHEMA = "address BIGINT, packet BINARY, n_words BIGINT, n_tokens BIGINT"


class TokenBlock(NamedTuple):
    """A deserialized row of a block table. ``tokens`` are indices into ``words`` and ``counts``.

    In the output of ``build_token_blocks``, words are hashes and counts cover the block's training
    texts. After ``encoded``, they are the vocabulary's ids and counts, each with a trailing 0.
    """

    number: int
    doc_ids: pa.Array
    lengths: np.ndarray
    is_training: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray


def iter_token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenBlock]:
    """Yield each row of a block table as a ``TokenBlock``."""
    for batch in batches:
        for row in batch.to_struct_array():
            fields = (
                unpack(row[name].as_py()) for name in ("texts", "words", "tokens")
            )
            columns = (column for field in fields for column in field)
            yield TokenBlock(row["block"].as_py(), row["doc_ids"].values, *columns)


def build_token_blocks(documents: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize documents into blocks. Materialize the result to keep the block ids stable."""
    rows = documents.select(
        *exprs(DOC_ID, TEXT), is_training.eqNullSafe(True).alias("is_training")
    )
    block_id = F.monotonically_increasing_id()
    return rows.mapInArrow(_tokenize, BLOCKS_SCHEMA).withColumn("block", block_id)


@stored
def count_words(corpus: DataFrame, part_words: int) -> DataFrame:
    """Count words in the training texts, aggregating about ``part_words`` entries per partition.

    Each partition is one packet of sorted hashes, ids and counts. Ids start at 1 and are assigned
    by descending count within a partition, so frequent words get small ids without a global sort.
    """
    n_parts = _estimate_partition_count(corpus, part_words)

    def aggregate_counts(packets: pa.Table, partition: pa.Table) -> pa.Table:
        address = partition["address"][0].as_py()
        hashes, counts, *_ = (
            unpack_all(packets) if len(packets) else np.empty((2, 0), np.int64)
        )
        words, word_idx = np.unique(hashes[counts > 0], return_inverse=True)
        totals = np.bincount(word_idx, counts[counts > 0]).astype(np.int64)
        ids = np.empty_like(totals)
        ids[np.argsort(-totals, kind="stable")] = (
            1 + address + n_parts * np.arange(len(words))
        )
        row = {
            "packet": pack(words, ids, totals),
            "n_words": len(words),
            "n_tokens": totals.sum(),
        }
        return pa.Table.from_pylist([{"address": address} | row])

    partitions = corpus.sparkSession.range(n_parts).toDF("address").groupBy("address")
    packets_by_partition = _build_word_packets(corpus, n_parts).groupBy("address")
    return packets_by_partition.cogroup(partitions).applyInArrow(
        aggregate_counts, VOCABULARY_SCHEMA
    )


def encoded(corpus: DataFrame, vocabulary: DataFrame, part_words: int) -> DataFrame:
    """Encode blocks with the vocabulary's ids and counts; both are 0 for out-of-vocabulary words."""

    def encode_blocks(blocks: pa.Table, responses: pa.Table) -> pa.Table:
        block_ids, word_idx, ids, counts = unpack_all(responses)
        order = np.argsort(word_idx, kind="stable")
        indices_by_block = (
            order[block_ids[order] == block_id]
            for block_id in blocks["block"].to_pylist()
        )
        words = pa.array(
            [
                pack(np.append(ids[idx], 0), np.append(counts[idx], 0))
                for idx in indices_by_block
            ]
        )
        return blocks.drop_columns("address").append_column("words", words)

    n_blocks = max(1, corpus.count())
    return (
        corpus.drop("words")
        .withColumn("address", F.col("block") % SCATTER % n_blocks)
        .groupBy("address")
        .cogroup(
            _lookup_word_ids(corpus, vocabulary, n_blocks, part_words).groupBy(
                "address"
            )
        )
        .applyInArrow(encode_blocks, f"{BLOCKS_SCHEMA}, block BIGINT")
    )


@stored
def _lookup_word_ids(
    corpus: DataFrame, vocabulary: DataFrame, n_blocks: int, part_words: int
) -> DataFrame:
    """Look up the id and count of each block's words and return packets addressed to the blocks.

    Vocabulary partitions are replicated if the corpus is larger than the one they were built from.
    """
    response_router = PacketRouter(n_blocks)
    n_parts = vocabulary.count()
    n_addresses = n_parts * math.ceil(
        _estimate_partition_count(corpus, part_words) / n_parts
    )
    replica_addresses = F.expr(
        f"explode(sequence(address, {n_addresses - 1}, {n_parts}))"
    )

    def lookup_words(packets: pa.Table, partition: pa.Table) -> pa.Table:
        if not len(packets):
            return packets
        (hashes, _, block_ids, word_idx), (words, ids, counts) = unpack_all(
            packets
        ), unpack_all(partition)
        positions = words.searchsorted(hashes)
        in_vocabulary = np.append(words, 0)[positions] == hashes
        results = (
            np.append(column, 0)[positions] * in_vocabulary for column in (ids, counts)
        )
        return pa.table(
            response_router.send(
                block_ids % SCATTER % n_blocks, block_ids, word_idx, *results
            )
        )

    requests = _build_word_packets(corpus, n_addresses).groupBy("address")
    partitions = vocabulary.withColumn("address", replica_addresses).groupBy("address")
    return response_router.deliver(
        requests.cogroup(partitions).applyInArrow(lookup_words, PACKETS_SCHEMA)
    )


def _estimate_partition_count(corpus: DataFrame, part_words: int) -> int:
    n_bytes = corpus.selectExpr("coalesce(sum(length(words)), 1)").first()[0]
    return math.ceil(n_bytes / 8 / part_words)


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_block_slices(batch["text"], BLOCK_BYTES):
            doc_ids, texts, is_training = batch[block].columns
            is_training = is_training.to_numpy(zero_copy_only=False)
            text_words = Words(texts.fill_null(""))
            hashes = np.insert(text_words.hashes(), text_words.offsets[1:], END_HASH)
            dict_array = pa.array(hashes).dictionary_encode()
            lengths = text_words.counts + 1
            words = dict_array.dictionary.to_numpy()
            tokens = dict_array.indices.to_numpy()
            counts = np.bincount(
                tokens[is_training.repeat(lengths)], minlength=len(words)
            )
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array([0, len(doc_ids)], doc_ids),
                    "texts": [pack(lengths, is_training)],
                    "words": [pack(words, counts)],
                    "tokens": [pack(tokens)],
                }
            )


def _build_word_packets(corpus: DataFrame, n_parts: int) -> DataFrame:
    """Build hash-partitioned packets of each word's hash, count, block id and index in the block."""
    route = PacketRouter(n_parts)
    send_words = partial(_send_words, route, n_parts)
    return route.deliver(
        corpus.select("block", "words").mapInArrow(send_words, PACKETS_SCHEMA)
    )


def _send_words(
    route: PacketRouter, n_parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, words in zip(batch["block"].to_pylist(), batch["words"]):
            hashes, counts = unpack(words.as_py())
            locations = np.full(len(hashes), block_id), np.arange(len(hashes))
            yield route.send(hashes % n_parts, hashes, counts, *locations)

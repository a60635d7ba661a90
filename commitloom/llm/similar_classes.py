"""Cluster passages from LSH buckets into verified near-duplicate classes.

Passages with identical shingles form one ``item``. Two items that share a bucket and pass the exact
comparison always end up in the same class, without expanding any bucket into pairs. Items are
compared in tiles of bounded size, and each tile emits only enough edges to connect its matches.

1. Assign each item to a tile of its anchor, the smallest item it shares any bucket with. Large
   groups are split across tiles, with the anchor replicated to each. This resolves almost every
   group of near-duplicates in time linear in its size.
2. A bucket is unresolved if it has multiple classes that have not been compared in the same tile.
   Its largest class needs no self-comparison, so only the remaining items are compared against the
   bucket's blocks.
3. If many items remain, for example when many texts share a passage, first prune those whose
   overlap with all other classes combined is too small to reach the threshold.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitloom.functions.sql import exprs
from commitloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    to_struct_array,
)
from commitloom.llm.frames import stored, with_texts
from commitloom.llm.shingles import TOLERANCE, SimilarityConfig
from commitloom.llm.texts import BLOCK_BYTES, row_sizes, text_udf
from commitloom.operators.graphs import connected_components
from commitloom.operators.joins import lookup
from commitloom.sources.scratch import materialize

# Target items per block. A block holds fewer if their total shingle count exceeds BLOCK_SHINGLES.
BLOCK_ITEMS = 256
BLOCK_SHINGLES = 1 << 19

EDGE_TYPE = pa.struct({"source": pa.int64(), "target": pa.int64()})


@stored
def similar_classes(
    sketches: DataFrame,
    documents: DataFrame,
    similarity: SimilarityConfig,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Cluster passages, each given as a document ``row_key`` and the ``SKETCH_TYPE`` fields.

    Returns each passage's ``row_key``, ``start``, ``end``, ``class_size``, sort key (``place``) and
    the minimum sort key in its class (``first``). Sort keys are structs ordered by ``doc_id`` (nulls
    last), ``row_key`` and ``start``. Those of duplicate rows differ only in a generated id.
    """
    members = _find_bucket_collisions(sketches, block_items)
    initial_tiles = materialize(_assign_initial_tiles(members))
    texts = _get_item_texts(initial_tiles, sketches, documents)

    tile_items = initial_tiles.selectExpr(
        "tile", "explode(array(item, anchor)) AS item"
    ).distinct()
    labels = initial_tiles.selectExpr("item", "tile", "item AS label")
    labels = _merge_similar_classes(
        labels, tile_items.withColumn("label", F.col("item")), texts, similarity
    )

    unresolved = materialize(_find_unresolved_buckets(members.join(labels, "item")))
    if not unresolved.filter("n_minor > 1").isEmpty():
        unresolved = materialize(
            _find_unresolved_buckets(
                _prune_unmatchable_items(unresolved, texts, similarity)
            )
        )
    if not unresolved.isEmpty():
        labels = _merge_similar_classes(
            labels, _build_block_pair_tiles(unresolved), texts, similarity
        )

    sort_key_expr = "struct(row_key.doc_id IS NULL, row_key, start, monotonically_increasing_id()) AS place"
    labelled = materialize(
        sketches.join(labels, "item", "left").selectExpr(
            "row_key", "start", "end", sort_key_expr, "coalesce(label, item) AS label"
        )
    )
    classes = labelled.groupBy("label").agg(
        *exprs("count(*) AS class_size", "min(place) AS first")
    )
    return lookup(labelled, classes, ["label"], "inner").drop("label")


@stored
def _find_bucket_collisions(sketches: DataFrame, block_items: int) -> DataFrame:
    """Return the members of multi-item buckets, with the fraction of a block each one occupies."""
    load_expr = f"greatest(size / {BLOCK_SHINGLES}, 1 / {block_items}) AS load"
    entries = sketches.selectExpr("explode(buckets) AS bucket", "item", load_expr)
    shared_buckets = _find_shared_buckets(entries)
    return entries.join(shared_buckets, "bucket").distinct()


@stored
def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    item_bounds = entries.groupBy("bucket").agg(
        *exprs("min(item) AS least", "max(item) AS greatest")
    )
    return item_bounds.filter("least < greatest").drop("greatest")


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each item an ``anchor`` and an initial ``tile``."""
    items = members.groupBy("item").agg(
        *exprs("min(least) AS anchor", "max(load) AS load")
    )
    groups = items.groupBy("anchor").agg(F.expr("ceil(sum(load)) AS n_blocks"))
    return lookup(items, groups, ["anchor"], "inner").selectExpr(
        "item", "anchor", "xxhash64(anchor, pmod(item, n_blocks)) AS tile"
    )


@stored
def _get_item_texts(
    items: DataFrame, sketches: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the text of one representative passage per item."""
    passages = sketches.join(items, "item", "left_semi").select(
        "item", "row_key", "start", "end"
    )
    passage_expr = (
        "string(substring(binary(text), int(start) + 1, int(end - start))) AS text"
    )
    return (
        with_texts(materialize(passages.dropDuplicates(["item"])), documents)
        .selectExpr("item", passage_expr)
        .dropDuplicates(["item"])
    )


@stored
def _merge_similar_classes(
    labels: DataFrame, visits: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the items that ``visits`` assigns to each tile and merge connected classes."""
    tiles = (
        visits.join(texts, "item")
        .groupBy("tile")
        .agg(F.expr("collect_list(struct(label, text)) AS members"))
    )
    edges = tiles.mapInArrow(
        partial(_verify_candidates, similarity), "source BIGINT, target BIGINT"
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "label")
    )
    return labels.join(components, "label", "left").selectExpr(
        "item", "tile", "coalesce(component, label) AS label"
    )


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, texts = batch["members"].flatten().flatten()
        labels = labels.to_numpy()
        offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        for tile_slice in slice_by_size(
            np.diff(lengths_to_offsets(row_sizes(texts))[offsets]), BLOCK_BYTES
        ):
            chunk_start = offsets[tile_slice.start]
            chunk_end = offsets[tile_slice.stop]
            sets = similarity.sets_of_texts(texts[chunk_start:chunk_end])
            edges = []
            for start, end in pairwise(offsets[tile_slice.start : tile_slice.stop + 1]):
                edges += similarity.links(
                    sets.part(start - chunk_start, end - chunk_start), labels[start:end]
                )
            yield pa.RecordBatch.from_struct_array(pa.array(edges, EDGE_TYPE))


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of unresolved buckets, rekeyed to deduplicate identical buckets.

    A bucket's largest class, ``major``, fills ``n_major`` blocks; the others fill ``n_minor``.
    """
    members = members.select("bucket", "item", "label", "tile", "load")
    tile_bounds = ("min(tile) AS low", "max(tile) AS high")
    buckets = (
        members.groupBy("bucket", "label")
        .agg(*exprs("sum(load) AS load", "bit_xor(item) AS id", *tile_bounds))
        .groupBy("bucket")
        .agg(
            *exprs(
                "bit_xor(id) AS id",
                "max_by(label, struct(load, label)) AS major",
                "ceil(max(load)) AS n_major",
                "ceil(sum(load) - max(load)) AS n_minor",
                "count(*) > 1 AND min(low) < max(high) AS is_open",
            )
        )
        .filter("is_open")
    )
    return (
        lookup(members, buckets, ["bucket"], "inner")
        .selectExpr(
            "id AS bucket",
            "item",
            "label",
            "tile",
            "load",
            "major",
            "n_major",
            "n_minor",
        )
        .distinct()
    )


@stored
def _prune_unmatchable_items(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop items from oversized buckets if they cannot match any other class in those buckets."""

    def compute_shingle_weights(block: pa.Array) -> pa.Array:
        sets = similarity.sets_of_texts(block)
        entries = to_struct_array(
            shingle=sets.shingles.view(np.int64), share=sets.shares()
        )
        return to_list_array(sets.offsets, entries)

    weights_udf = text_udf(
        compute_shingle_weights, "ARRAY<STRUCT<shingle: BIGINT, share: DOUBLE>>"
    )
    oversized = members.filter("n_minor > 1")
    shingles = materialize(
        texts.join(oversized.select("item", "label").distinct(), "item").select(
            "item", "label", F.inline(weights_udf("text"))
        )
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(label) < max(label) AS is_shared")
    )
    candidates = (
        lookup(shingles, shingle_flags.filter("is_shared"), ["shingle"], "left_semi")
        .groupBy("item")
        .agg(F.sum("share").alias("share"))
        .filter(f"share >= {similarity.threshold - TOLERANCE}")
    )
    return members.filter("n_minor <= 1").unionByName(
        oversized.join(candidates, "item", "left_semi")
    )


def _build_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in a bucket, unless both belong to its largest class."""
    block_expr = (
        "if(label = major, n_minor + pmod(item, n_major), pmod(item, n_minor)) AS block"
    )
    other_block_expr = "explode(sequence(0, if(label = major, n_minor, n_minor + n_major) - 1)) AS other"
    return (
        members.selectExpr("bucket", "item", "label", block_expr, other_block_expr)
        .filter("block <> other")
        .selectExpr(
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
            "item",
            "label",
        )
    )

"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from commitloom.llm.frames import select_documents_by_key, row_key, stored
from commitloom.llm.minhash import SKETCH_TYPE, Bands, prob_minhash
from commitloom.llm.shingles import SimilarityConfig
from commitloom.llm.similar_classes import BLOCK_ITEMS, similar_classes
from commitloom.llm.texts import text_udf, utf8_buffers
from commitloom.sources.scratch import materialize

WEIGHTED_JACCARD = SimilarityConfig(weighted=True)


@stored
def near_duplicate_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = WEIGHTED_JACCARD,
    recall: float = 0.9999,
    max_hashes: int = 128,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. Every match is verified against the full texts. Null texts and texts
    without words form a single cluster.

    Returns one row per input row with ``doc_id``, ``class_id`` (the cluster's smallest ID, nulls
    last), ``class_size``, ``kept`` (true for exactly one row per cluster, even among identical
    rows) and ``row_key``.
    """
    bands = Bands.tuned(similarity.threshold, recall, max_hashes)
    sketch_udf = text_udf(partial(_sketch_texts, similarity, bands), SKETCH_TYPE)
    sketches = documents.select(row_key(), sketch_udf("text").alias("sketch"))
    sketches = materialize(sketches.select("row_key", "sketch.*"))
    return similar_classes(sketches, documents, similarity, block_items).selectExpr(
        "row_key.doc_id",
        "first.row_key.doc_id AS class_id",
        "class_size",
        "place = first AS kept",
        "row_key",
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one full row per cluster. ``options`` are passed to ``near_duplicate_classes``."""
    return select_documents_by_key(
        documents, near_duplicate_classes(documents, **options).filter("kept")
    )


def _sketch_texts(
    similarity: SimilarityConfig, bands: Bands, texts: pa.Array
) -> pa.Array:
    sets = similarity.sets_of_texts(texts)
    n_bytes = np.diff(utf8_buffers(texts)[1])
    return bands.sketches(
        sets, prob_minhash(sets, bands.n_hashes), np.zeros_like(n_bytes), n_bytes
    )

"""Document quality scoring with a byte-level convolutional network."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitloom.llm.byte_network import ByteNetwork, chunk_texts, fit
from commitloom.llm.frames import DOC_ID, TEXT
from commitloom.llm.texts import text_udf
from commitloom.sources.scratch import materialize, scratch_scope

MIN_SCORE = 0.3


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    max_bytes: int = 64 << 20,
    n_steps: int = 600,
) -> ByteNetwork:
    """Train the network on binary ``quality`` labels (0 or 1) keyed by ``doc_id``.

    Training uses the full text of a pseudo-random sample of at most ``max_examples`` labelled
    documents and ``max_bytes`` in total. Texts that exceed the remaining budget are skipped, never
    truncated. Labels that contain a null or match no non-empty document are ignored. Duplicate
    labels are averaged and duplicate documents count once. With no labels, every text scores 0.5.
    """
    texts = documents.selectExpr(DOC_ID, TEXT)
    sampled_labels = (
        labels.selectExpr(DOC_ID, "double(quality) AS label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    with scratch_scope():
        examples = materialize(
            texts.filter("text <> ''")
            .join(F.broadcast(sampled_labels), "doc_id")
            .select(F.xxhash64("doc_id", "text").alias("draw"), "label", "text")
            .dropDuplicates(["draw"])
        )
        sizes = (
            examples.select("draw", F.octet_length("text"))
            .orderBy("draw")
            .limit(max_examples)
        )
        sample_keys = pa.table(
            {
                "draw": pa.array(
                    _take_within_budget(sizes.collect(), max_bytes), pa.int64()
                )
            }
        )
        sample_keys_df = F.broadcast(
            documents.sparkSession.createDataFrame(sample_keys)
        )
        sample = examples.join(sample_keys_df, "draw").toArrow().sort_by("draw")
    return fit(
        *chunk_texts(sample["text"].combine_chunks()),
        sample["label"].to_numpy(),
        n_steps
    )


def quality_score(network: ByteNetwork, text: Column) -> Column:
    """Return the probability that the full text is high quality. Null and empty texts score 0."""
    score_udf = text_udf(
        lambda texts: pa.array(network.probabilities(*chunk_texts(texts))), "DOUBLE"
    )
    return F.when(text != "", score_udf(text)).otherwise(0.0)


def filter_by_quality(
    documents: DataFrame, network: ByteNetwork, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``min_score``, keeping all columns."""
    return documents.filter(quality_score(network, F.col("text")) >= min_score)


def _take_within_budget(
    sizes: Iterable[tuple[int, int]], remaining_bytes: int
) -> Iterator[int]:
    for sample_key, n_bytes in sizes:
        if n_bytes <= remaining_bytes:
            remaining_bytes -= n_bytes
            yield sample_key

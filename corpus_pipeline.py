"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All but
the last only filter rows and leave them unchanged. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from commitloom.llm.decontamination import drop_contaminated
from commitloom.llm.exact_dedup import DigestIndex
from commitloom.llm.near_dedup import drop_near_duplicates
from commitloom.llm.packing import pack_pieces
from commitloom.llm.quality import filter_by_quality
from commitloom.llm.queries import (
    checksummed_pieces,
    read_corpus_table,
    train_quality_network,
)
from commitloom.sources.scratch import output_folder, scratch_scope
from commitloom.sources.tables import publish


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts and those rejected by a classifier trained on labelled documents."""
    return filter_by_quality(docs, train_quality_network(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are equal apart from whitespace, keeping the longest, then the first."""
    return DigestIndex(spark, output_folder(spark, None)).deduplicate(
        docs, batch="documents"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into chunks of token ``ids`` and assign each a position in a sequence.

    A null text yields only the EOS token. ``packing.build_sequences`` concatenates the chunks.
    """
    return pack_pieces(checksummed_pieces(docs))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``. Each stage writes a Parquet table that the next reads."""
    output_dir = output_folder(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = publish(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs

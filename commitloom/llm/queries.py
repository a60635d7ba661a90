"""Table-level jobs for the corpus operators. Each takes a Spark session and table locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitloom.llm.byte_network import ByteNetwork
from commitloom.llm.decontamination import find_overlaps
from commitloom.llm.exact_dedup import DigestIndex
from commitloom.llm.frames import in_fold
from commitloom.llm.language_id import train_language_filters
from commitloom.llm.language_model import train_and_score
from commitloom.llm.near_dedup import near_duplicate_classes
from commitloom.llm.packing import pack_pieces
from commitloom.llm.quality import MIN_SCORE, train_quality_model, quality_score
from commitloom.llm.substring_dedup import remove_duplicate_spans
from commitloom.llm.tokens import tokenize_into_pieces
from commitloom.llm.warc import read_archives, resolve_revisits, write_archives
from commitloom.sources.inputs import TableLocations, resolve_table_path
from commitloom.sources.scratch import materialize, output_folder
from commitloom.sources.tables import read_table


def read_corpus_table(
    spark: SparkSession, data: TableLocations, table: str
) -> DataFrame:
    """Read an input table, such as ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return read_table(spark, resolve_table_path(data, table))


def near_duplicates(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Assign each document to a near-duplicate class and flag the one to keep per class."""
    return near_duplicate_classes(read_corpus_table(spark, data, "documents")).drop(
        "row_key"
    )


def checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces and add a CRC32 checksum of each piece's token ``ids``."""
    return tokenize_into_pieces(documents).withColumn("ids_crc32", F.crc32("ids"))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return each piece's position in the packed sequences and the checksum of its token ids."""
    return pack_pieces(checksummed_pieces(documents).drop("ids"))


def packed_documents(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Tokenize all documents and pack them into training sequences."""
    return build_packing_plan(read_corpus_table(spark, data, "documents"))


def train_quality_network(spark: SparkSession, data: TableLocations) -> ByteNetwork:
    """Train the quality classifier, holding out one of five folds of the labels."""
    labels = read_corpus_table(spark, data, "labels").filter(~in_fold(5, 0))
    return train_quality_model(read_corpus_table(spark, data, "documents"), labels)


def quality_scores(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Score the quality of every document and flag those in the held-out fold."""
    score = quality_score(train_quality_network(spark, data), F.col("text"))
    return (
        read_corpus_table(spark, data, "documents")
        .select("doc_id", in_fold(5, 0).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))
    )


def archived_pages(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in the new directory ``output`` and list their records.

    Sizes and digests are computed from the payloads read back. A corrupt record fails the job.
    """
    output_dir = output_folder(spark, output)
    write_archives(read_corpus_table(spark, data, "pages"), output_dir)
    raise_error_expr = "raise_error(concat_ws(': ', archive, offset, error))"
    records = read_archives(spark, output_dir).selectExpr(
        f"if(error IS NULL, record_type, {raise_error_expr}) AS record_type",
        "record_id",
        "refers_to",
        "page_id",
        "bigint(length(payload)) AS n_bytes",
        "sha1(payload) AS digest",
    )
    return resolve_revisits(
        materialize(records), "page_id", "n_bytes", "digest"
    ).selectExpr(
        "page_id",
        "coalesce(n_bytes, original.n_bytes) AS payload_bytes",
        "coalesce(digest, original.digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def benchmark_overlaps(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Report each document's overlap with the benchmark and summarize the matching items."""
    documents, benchmark = (
        read_corpus_table(spark, data, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def exact_duplicates(
    spark: SparkSession,
    data: TableLocations,
    index: str | None = None,
    batch: str = "documents",
) -> DataFrame:
    """Add the documents to a digest index (a new one by default) and flag which ones to keep."""
    digest_index = DigestIndex(spark, output_folder(spark, index))
    return digest_index.add(
        read_corpus_table(spark, data, "documents"), batch
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def without_repeats(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return remove_duplicate_spans(read_corpus_table(spark, data, "documents"))


def language_model_scores(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Train a model on six of seven folds, save it to ``output`` and score every document."""
    documents = read_corpus_table(spark, data, "documents")
    output_dir = output_folder(spark, output)
    return train_and_score(documents, ~in_fold(7, 2), output_dir).selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Predict the language of every document with a model trained on two of three folds."""
    documents = read_corpus_table(spark, data, "documents")
    held_out = in_fold(3, 1)
    prediction = train_language_filters(documents.filter(~held_out)).identify(
        F.col("text")
    )
    return documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr("doc_id", "held_out", "found.lang AS lang_pred", "found.score")

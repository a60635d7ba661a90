"""DataFrame helpers shared by the corpus operators.

Documents are rows with an integer ``doc_id`` and a ``text``. Both may be null or duplicated.
Operators read only the columns they reference, so additional columns can have any name.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitloom.runtime import setting
from commitloom.sources.scratch import materialize_with_cleanup

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

DOC_ID = "bigint(doc_id) AS doc_id"
TEXT = "string(text) AS text"

# Maximum number of rows in the bitmap that ``with_texts`` broadcasts.
BITMAP_WORDS = 1 << 21


def row_key() -> Column:
    """Build a join key from ``doc_id`` and the text hash to disambiguate null or duplicate IDs."""
    # Use nullable fields to match a materialized key. Otherwise joins add a cast and a shuffle.
    key = F.expr("struct(doc_id, xxhash64(string(text)))")
    return key.cast("STRUCT<doc_id: BIGINT, text_hash: BIGINT>").alias("row_key")


def select_documents_by_key(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one document, with all its columns, for each ``row_key`` in ``keys_df``."""
    keyed_df = documents.select(row_key(), F.struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )
    return keyed_df.join(keys_df.select("row_key"), "row_key", "left_semi").select(
        "row.*"
    )


def with_texts(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Join materialized rows to each matching document's ``text`` (empty if null) on ``row_key``.

    A broadcast bitmap of text hashes filters out most non-matching documents before the shuffle.
    """
    word_idx = F.expr(f"pmod(row_key.text_hash >> 6, {BITMAP_WORDS}) AS word")
    bit_mask = "shiftleft(1L, int(row_key.text_hash & 63))"
    bitmap_df = df.groupBy(word_idx).agg(F.expr(f"bit_or({bit_mask}) AS bits"))
    return (
        documents.select(row_key(), F.expr("coalesce(string(text), '') AS text"))
        .withColumn("word", word_idx)
        .join(F.broadcast(bitmap_df), "word")
        .filter(f"bits & {bit_mask} <> 0")
        .select("row_key", "text")
        .join(df, "row_key")
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. Null IDs are in fold 0."""
    return F.expr(f"crc32(coalesce(string(doc_id), '')) % {n_folds} = {fold}")


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to eagerly materialize its result and clean up its intermediate data.

    The step's first argument must be a DataFrame. The result is written to a table in the shared
    directory, so the step's shuffle files and intermediate tables can be deleted. A job's peak disk
    usage is then that of its largest step rather than the sum of all steps. Skewed join partitions
    are split even if an aggregation on the same key follows.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        with setting(spark, SHUFFLE_CLEANUP_CONF, "true"), setting(
            spark, FORCE_SKEW_JOIN_CONF, "true"
        ):
            return materialize_with_cleanup(lambda: step(df, *args, **kwargs))

    return wrapper

"""Exact deduplication against a persistent digest index, using only DataFrame operations."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitloom.functions.sql import exprs
from commitloom.llm.frames import DOC_ID, select_documents_by_key, row_key
from commitloom.sources import files
from commitloom.sources.scratch import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


class DigestIndex:
    """A persistent index from each text's SHA-256 digest to the document and batch that added it.

    The index is a Parquet table under ``path``, bucketed and sorted by digest. Each batch is
    repartitioned to match the buckets for a sort-merge join, so the index is never shuffled or
    rewritten. Later sessions can reopen it by path. ``n_buckets`` applies only when the index is
    created and defaults to the session's shuffle partition count. Do not add batches concurrently.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        if not files.glob(spark, f"{path}/buckets-*"):
            n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            files.ManagedFolder(spark, f"{path}/buckets-{n_buckets}")
        (location,) = files.glob(spark, f"{path}/buckets-*")
        self._spark = spark
        self._n_buckets = int(location.rpartition("-")[2])
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table}
                (digest BINARY, keep_id BIGINT, batch STRING) USING parquet
                CLUSTERED BY (digest) SORTED BY (digest) INTO {self._n_buckets} BUCKETS
                LOCATION {{location}}""",
            location=location,
        )

    def entries(self) -> DataFrame:
        """Return one row per distinct text, with ``digest``, ``keep_id`` and ``batch``."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not in the index, partitioned to match its buckets."""
        return self._merge(df, "left_anti")

    def add(self, documents: DataFrame, batch: str) -> DataFrame:
        """Append a batch's new digests to the index and flag which of its rows to keep.

        Texts are compared ignoring ASCII whitespace, with null treated as empty. Texts indexed by
        an earlier batch are not kept again. Otherwise the row with the most code points is kept,
        with ties broken by lowest ``doc_id`` (nulls last); among identical rows, exactly one is
        kept. The operation is idempotent: retrying a batch under the same name, e.g. after a crash,
        appends only the missing entries and returns the same result.

        Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (number of equal
        texts in this batch), ``kept``, ``digest`` and ``row_key``. No text is shuffled.
        """
        text = F.expr("coalesce(string(text), '')")
        digests_df = materialize(
            documents.select(
                *exprs(DOC_ID, "monotonically_increasing_id() AS row_id"),
                row_key(),
                F.unhex(
                    F.sha2(F.regexp_replace(text, WHITESPACE_PATTERN, ""), 256)
                ).alias("digest"),
                F.length(text).alias("length"),
            )
        )
        best_row = "min(struct(-length, doc_id IS NULL, doc_id, row_id))"
        # Materialize to avoid skew: otherwise the optimizer would join before aggregating and send
        # all copies of a text to one task.
        groups_df = materialize(
            digests_df.groupBy("digest").agg(
                *exprs("count(*) AS group_size", f"{best_row} AS best")
            )
        )
        new_entries_df = self.unseen(groups_df).select(
            "digest", "best.doc_id", F.lit(batch)
        )
        new_entries_df.write.insertInto(self._table)

        resolved_df = materialize(self._merge(groups_df, "inner"))
        is_kept = (F.col("batch") == batch) & F.expr(
            "row_id = best.row_id AND doc_id <=> keep_id"
        )
        return digests_df.join(resolved_df, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            "digest",
            "row_key",
        )

    def deduplicate(self, documents: DataFrame, batch: str) -> DataFrame:
        """Add a batch to the index and return its deduplicated rows, preserving all columns."""
        return select_documents_by_key(
            documents, self.add(documents, batch).filter("kept")
        )

    def _merge(self, df: DataFrame, how: str) -> DataFrame:
        bucketed_df = df.repartition(self._n_buckets, "digest")
        return bucketed_df.join(self.entries().hint("merge"), "digest", how)

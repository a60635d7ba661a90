"""Publish and read versioned tables.

A published table is a folder of numbered revisions, ``<table>/rev-000001`` and so on, each a
plain Parquet dataset. Readers use the latest revision that has Spark's ``_SUCCESS`` marker.
Publishing is therefore atomic, reruns do not duplicate rows, and no job has to delete or rename
the output of an earlier run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from commitloom.sources import files


def list_complete_revisions(spark: SparkSession, pattern: str) -> list[str]:
    """List the complete revisions of the tables that match a glob pattern, oldest first."""
    markers = files.glob(spark, f"{pattern}/rev-*/_SUCCESS")
    return [marker.removesuffix("/_SUCCESS") for marker in markers]


def resolve_current_revision(spark: SparkSession, path: str) -> str:
    """Return a table's latest complete revision, or ``path`` itself if there is none."""
    return max(list_complete_revisions(spark, path), default=path)


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a published table or a plain Parquet file or folder."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(resolve_current_revision(spark, str(path)))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def publish(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: int | str
) -> DataFrame:
    """Write rows as the next revision of a table and return them as stored."""
    spark = rows.sparkSession
    revision_numbers = [
        int(folder.rpartition("-")[2]) for folder in files.glob(spark, f"{path}/rev-*")
    ]
    revision = f"{path}/rev-{max(revision_numbers, default=0) + 1:06d}"
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.options(**options).partitionBy(*partition_by).parquet(revision)
    return spark.read.schema(rows.schema).parquet(revision)


def cluster_for_write(
    rows: DataFrame, cluster_column: str, *sort_columns: str
) -> DataFrame:
    """Rebalance rows by ``cluster_column`` and sort within partitions before writing.

    Unlike with directory partitioning, small groups share a file, where readers can locate them
    through Parquet statistics, and a very large group is split across several files.
    """
    return rows.hint("rebalance", cluster_column).sortWithinPartitions(
        cluster_column, *sort_columns
    )

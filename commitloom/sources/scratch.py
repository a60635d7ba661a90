"""Intermediate tables in the cluster's shared checkpoint folder.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. Such a table survives
executor loss, is read back with column pruning, and gives the planner accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from commitloom.sources.files import ManagedFolder

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="commitloom-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output path: ``output`` if given, otherwise a new one in the shared folder."""
    return (
        str(output) if output else f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def _store(rows: DataFrame, spark: SparkSession) -> tuple[DataFrame, ManagedFolder]:
    folder = ManagedFolder(
        spark, f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}", temporary=True
    )
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path), folder


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write rows to a scratch table and read them back in ``session``, by default their own.

    The table lives until the enclosing ``scratch_scope`` exits or, without one, until the
    application ends.
    """
    return _store(rows, session or rows.sparkSession)[0]


class IterationState:
    """The state table that an operator rewrites on each iteration; only the latest is retained."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize rows, which may derive from the previous table, then drop that table."""
        stored_df, folder = _store(rows, rows.sparkSession)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return stored_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Drop the tables materialized inside the block on exit. Required for long-running jobs."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and drop the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build_df())

"""Tables that an incremental job extends in numbered steps, such as hours or micro-batches.

Each step is published under ``<table>/step=<n>``. A step reads only the output of earlier steps
and a rerun overwrites its own rows, so retrying a step after a failure is idempotent.
"""

import math
from collections import deque
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from commitloom.sources.files import ManagedFolder, glob
from commitloom.sources.tables import list_complete_revisions, empty_table, publish

# A stream replays at most its last two steps, and each of those needs the previous step's state.
RETAINED_STATE_STEPS = 3


def _step_folders(spark: SparkSession, path: str) -> dict[int, str]:
    revisions = list_complete_revisions(spark, f"{path}/step=*")
    return {
        int(folder.split("/")[-2].removeprefix("step=")): folder for folder in revisions
    }


def read_steps(spark: SparkSession, path: str) -> DataFrame:
    """Read all steps of a log, such as verdicts or responses, from a stream or the hourly replay."""
    return spark.read.parquet(*_step_folders(spark, str(path)).values())


def read_latest_step(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a table that a stream rewrites every step, such as its totals."""
    folders = _step_folders(spark, str(path))
    return spark.read.parquet(folders[max(folders)])


class StepTable:
    """A table partitioned by step: read all steps for a log, or the latest for a job's state.

    With ``keep`` set, this instance retains only that many of the steps it has created, so a
    long-running job does not accumulate old state. Steps from earlier runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keep: int | None = None
    ):
        self._spark = spark
        self._path = path
        self._keep = keep
        self._empty = empty_table(spark, schema)
        self._created: deque[ManagedFolder] = deque()

    @property
    def columns(self) -> list[str]:
        """The column names of the declared schema."""
        return self._empty.columns

    def write(self, step: int, rows: DataFrame) -> DataFrame:
        """Write a step's rows with the declared schema and return them as stored."""
        folder = f"{self._path}/step={step}"
        if self._keep and not glob(self._spark, folder):
            self._created.append(ManagedFolder(self._spark, folder))
        stored_df = publish(rows.to(self._empty.schema), folder)
        while self._keep and len(self._created) > self._keep:
            self._created.popleft().remove()
        return stored_df

    def steps(
        self, before: float = math.inf, after: float = -math.inf
    ) -> dict[int, str]:
        """Map each complete step strictly between ``after`` and ``before`` to its folder."""
        latest_revisions = _step_folders(self._spark, self._path)
        return {
            step: path
            for step, path in latest_revisions.items()
            if after < step < before
        }

    def read(self, before: float = math.inf, after: float = -math.inf) -> DataFrame:
        """Read all steps strictly between ``after`` and ``before``."""
        return self._read(self.steps(before, after).values())

    def latest(self, before: float = math.inf) -> DataFrame:
        """Read the latest step earlier than ``before``; the result is empty if there is none."""
        steps = self.steps(before)
        return self._read([steps[max(steps)]] if steps else [])

    def _read(self, folders: Iterable[str]) -> DataFrame:
        reader = self._spark.read.schema(self._empty.schema)
        return reader.parquet(*folders) if folders else self._empty

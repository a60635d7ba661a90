"""A log-structured table with one current row per key, where a step's cost scales with its own rows.

Each step writes only its changes. Every few steps these are compacted into one Parquet segment,
every few of those into a larger one, and so on, so a row is rewritten a logarithmic number of times
and the seed rows never are. Compacted segments are sorted by the bucket column ``part`` and have
small row groups, so a lookup of a few keys can skip nearly all row groups.
"""

import math
from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitloom.functions.sql import MIN_LONG, exprs
from commitloom.sources import files
from commitloom.sources.tables import list_complete_revisions, empty_table, publish

NUM_HASH_BUCKETS = 1 << 16
MAX_LISTED_BUCKETS = 1 << 13
ROW_GROUP_BYTES = 4 << 20
# Number of steps to retain the inputs of a compaction, for retried steps and slow readers.
HISTORY = 16

_INITIAL_SEGMENT_LEVEL = 99
# Markers on a compacted segment: one of its steps was rewritten, or its inputs have been deleted.
_VOID, _FINAL = "_VOID", "_FINAL"


class _Segment(NamedTuple):
    """The changes from steps ``first`` through ``last``, after ``level`` rounds of compaction."""

    first: int
    last: int
    level: int
    revision: str

    @property
    def folder(self) -> str:
        return self.revision.rpartition("/")[0]


def read_keyed_table(spark: SparkSession, path: str, *key: str) -> DataFrame:
    """Read the latest row per key from a table maintained by a stream, such as call outcomes."""
    segment_df = spark.read.parquet(
        list_complete_revisions(spark, f"{path}/steps_*")[-1]
    )
    return KeyedTable(
        spark, str(path), segment_df.drop("step", "part").schema.toDDL(), key
    ).read()


class KeyedTable:
    """A merge-on-read table stored under ``path`` with primary key ``key``.

    ``merge`` lists the aggregates that combine a key's rows across steps; by default the latest
    step wins. Merged rows that fail the ``keep`` predicate are dropped. ``part`` is an integer
    bucket expression over the first key column, by default a hash of it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merge: Sequence[str] = (),
        keep: str = "true",
        part: str | None = None,
        compact_after: int = 8,
    ):
        self._spark = spark
        self._path = path
        self._key = key
        self._keep = keep
        self._empty = empty_table(spark, f"{schema}, step BIGINT, part BIGINT")
        value_columns = [
            name for name in self._empty.columns if name not in (*key, "step", "part")
        ]
        self._merge = merge or [
            f"max_by({name}, step) AS {name}" for name in value_columns
        ]
        self._part = part or f"pmod(xxhash64({key[0]}), {NUM_HASH_BUCKETS})"
        self._compact_after = compact_after
        self._created: dict[str, files.ManagedFolder] = {}
        self._foldings: deque[list[tuple[_Segment, list[_Segment]]]] = deque()

    @staticmethod
    def exists_at(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` holds a keyed table with at least one complete segment."""
        return not files.is_file(spark, path) and bool(
            list_complete_revisions(spark, f"{path}/steps_*")
        )

    def seed(self, rows: DataFrame) -> None:
        """Load the initial rows before the first step. Does nothing if the table exists."""
        if not self.exists_at(self._spark, self._path):
            self._write(MIN_LONG, MIN_LONG, _INITIAL_SEGMENT_LEVEL, rows)

    def upsert(self, step: int, rows: DataFrame) -> DataFrame:
        """Atomically upsert a step's rows, at most one per key, and return them as stored.

        A step may be retried or written out of order. This invalidates every compacted segment
        that ends at or after that step.
        """
        for segment in self._pieces(step):
            if segment.level and segment.last >= step:
                files.create_marker_file(self._spark, f"{segment.revision}/{_VOID}")
                self._foldings.clear()
        stored_df = self._write(step, step, 0, rows)
        self._foldings.append(self._fold(step))
        if len(self._foldings) > HISTORY:
            for compacted, sources in self._foldings.popleft():
                files.create_marker_file(self._spark, f"{compacted.revision}/{_FINAL}")
                for folder in self._created.keys() & {
                    source.folder for source in sources
                }:
                    self._created.pop(folder).remove()
        return stored_df.drop("step", "part")

    def read(
        self,
        before: float = math.inf,
        matching: DataFrame | None = None,
        buckets: DataFrame | None = None,
    ) -> DataFrame:
        """Return a snapshot of the table built from the steps earlier than ``before``.

        ``matching`` filters the rows with a semi join. It is applied before the steps are merged,
        so its columns must be immutable for a key. If it includes the first key column, only the
        corresponding buckets are read. ``buckets`` explicitly lists the ``part`` values to read.
        """
        segments = self._cover(before)
        rows = self._rows(segments)
        if buckets is not None:
            rows = rows.join(buckets.distinct(), "part", "left_semi")
        elif matching is not None and self._key[0] in matching.columns:
            buckets = matching.selectExpr(f"{self._part} AS part")
        is_large = (
            files.size(self._spark, segment.revision) > ROW_GROUP_BYTES
            for segment in segments
        )
        if buckets is not None and any(is_large):
            rows = rows.filter(_bucket_filter_sql(buckets))
        if matching is not None:
            rows = rows.join(matching.distinct(), matching.columns, "left_semi")
        return self._merged(rows)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self._key).agg(*exprs(*self._merge)).filter(self._keep)

    def _rows(self, segments: list[_Segment]) -> DataFrame:
        reader = self._spark.read.schema(self._empty.schema)
        return (
            reader.parquet(*(segment.revision for segment in segments))
            if segments
            else self._empty
        )

    def _write(self, first: int, last: int, level: int, rows: DataFrame) -> DataFrame:
        folder = f"{self._path}/steps_{first}_{last}_{level}"
        if not files.glob(self._spark, folder):
            managed_folder = files.ManagedFolder(self._spark, folder)
            self._created[files.glob(self._spark, folder)[0]] = managed_folder
        rows = rows.selectExpr("*", f"{last}L AS step", f"{self._part} AS part")
        rows = rows.to(self._empty.schema)
        output_df = rows.orderBy("part", *self._key) if level else rows
        return publish(output_df, folder, **{"parquet.block.size": ROW_GROUP_BYTES})

    def _fold(self, step: int) -> list[tuple[_Segment, list[_Segment]]]:
        """Compact the latest segments while enough share a level; return (output, inputs) pairs."""
        compactions, segments = [], self._cover(step + 1)
        while (
            len(candidates := segments[-self._compact_after :]) == self._compact_after
        ):
            if len({segment.level for segment in candidates}) > 1:
                break
            merged_df = self._merged(self._rows(candidates))
            self._write(candidates[0].first, step, candidates[0].level + 1, merged_df)
            segments = self._cover(step + 1)
            compactions.append((segments[-1], candidates))
        return compactions

    def _cover(self, before: float) -> list[_Segment]:
        """Return the fewest segments that cover all steps earlier than ``before``, oldest first."""
        selected: deque[_Segment] = deque()
        for segment in sorted(
            self._pieces(before), key=lambda segment: (-segment.last, segment.first)
        ):
            if segment.last < (selected[0].first if selected else before):
                selected.appendleft(segment)
        return list(selected)

    def _pieces(self, snapshot_step: float) -> list[_Segment]:
        """List all valid segments. Raise if the snapshot before ``snapshot_step`` has expired."""
        markers = set(files.glob(self._spark, f"{self._path}/steps_*/rev-*/_[A-Z]*"))
        revisions = sorted(
            marker.removesuffix("/_SUCCESS")
            for marker in markers
            if "/_SUCCESS" in marker
        )
        latest_revisions = {revision.split("/")[-2]: revision for revision in revisions}
        segments = [
            _Segment(*map(int, name.split("_")[1:]), revision)
            for name, revision in latest_revisions.items()
            if f"{revision}/{_VOID}" not in markers
        ]
        finalized = (
            segment for segment in segments if f"{segment.revision}/{_FINAL}" in markers
        )
        if any(segment.last >= snapshot_step for segment in finalized):
            raise ValueError(
                f"{self._path} no longer has its state before step {snapshot_step}."
            )
        return segments


def _bucket_filter_sql(buckets: DataFrame) -> str:
    """Build a predicate for Parquet pushdown: an IN list of buckets, or a range if there are many."""
    bucket_ids = [
        str(row.part)
        for row in buckets.dropna().distinct().head(MAX_LISTED_BUCKETS + 1)
    ]
    if len(bucket_ids) <= MAX_LISTED_BUCKETS:
        return f"part IN ({', '.join(bucket_ids)})" if bucket_ids else "false"
    min_bucket, max_bucket = buckets.agg(F.min("part"), F.max("part")).first()
    return f"part BETWEEN {min_bucket} AND {max_bucket}"

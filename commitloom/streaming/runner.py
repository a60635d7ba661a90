"""Start, stop and resume streaming queries.

Spark's checkpoint records the input of each micro-batch and replays the last one after a failure.
Batch handlers write to step tables, where a replayed step overwrites its earlier output. These
idempotent writes give exactly-once semantics.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from commitloom.runtime import setting
from commitloom.sources.inputs import TableLocations, load_stream
from commitloom.sources.scratch import materialize, output_folder, scratch_scope
from commitloom.sources.steps import RETAINED_STATE_STEPS, StepTable

log = logging.getLogger(__name__)

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamOptions:
    """Options for running a stream.

    ``restart`` is the checkpoint and state directory, by default inside the output directory. The
    two directories are coupled: to start from scratch, use a new path for both.

    Without a ``trigger_interval``, such as "10 seconds", the stream stops once it has processed
    the available input. ``input_ends`` then signals that no more input will arrive, so buffered
    requests are flushed; disable it to pause a stream that will be resumed.

    Streams that order requests by event time take two more options. ``event_time`` is a column or
    SQL expression to use as a request's timestamp instead of its arrival time. ``heartbeats``
    advances event time when there is no traffic: a directory that receives ``heartbeat_no`` and
    ``ts`` rows, or "clock" for the wall clock, which applies only while the input is idle.
    """

    restart: str | None = None
    max_files_per_batch: int | None = None
    trigger_interval: str | None = None
    input_ends: bool = True
    event_time: str | None = None
    heartbeats: str | None = None


class StreamRun:
    """Manages the sources, output locations and micro-batch loop of one stream run."""

    def __init__(
        self,
        spark: SparkSession,
        data: TableLocations,
        output: str | None,
        options: StreamOptions | None,
    ):
        self.spark = spark
        self._data = data
        self.options = options or StreamOptions()
        self.output = output_folder(spark, output)
        self.state = str(self.options.restart or f"{self.output}/restart")

    def source(self, table: str) -> DataFrame:
        """Read an input table as a stream."""
        return load_stream(
            self.spark, self._data, table, self.options.max_files_per_batch
        )

    def output_log(self, name: str, schema: str) -> StepTable:
        """Return an output table that each step appends to."""
        return StepTable(self.spark, f"{self.output}/{name}", schema)

    def output_snapshot(self, name: str, schema: str) -> StepTable:
        """Return an output table that each step rewrites in full."""
        return StepTable(
            self.spark, f"{self.output}/{name}", schema, keep=RETAINED_STATE_STEPS
        )

    def state_table(self, name: str, schema: str) -> StepTable:
        """Return a state table that each step rewrites for the next step to read."""
        return StepTable(
            self.spark, f"{self.state}/{name}", schema, keep=RETAINED_STATE_STEPS
        )

    def drain(
        self,
        stream: DataFrame,
        handler: Callable[[int, DataFrame], object],
        mode: str = "append",
    ) -> None:
        """Call the handler with each micro-batch's ID and data until the stream stops."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Spark would rescan the full batch for each use; materializing allows column pruning.
            with scratch_scope():
                handler(batch_id, materialize(batch, self.spark))
            log.info("Finished micro-batch %d into %s", batch_id, self.output)

        interval = self.options.trigger_interval
        writer = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(mode)
            .option("checkpointLocation", f"{self.state}/progress")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        # State may not fit in memory, so use RocksDB unless the session sets another provider.
        provider = self.spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
        with setting(self.spark, _STATE_STORE_SETTING, provider):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

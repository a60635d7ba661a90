"""Reorder a log that arrives in ``seq`` order into batches that are final in event time.

Spark's watermark advances only between batches and silently drops late rows. Here a request is
late if its event time trails that of any earlier log entry by more than the allowed lateness.
This is independent of batch boundaries, and late requests are passed on so they can be answered.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from commitloom.functions.requests import TS_MS
from commitloom.functions.sql import MIN_LONG, exprs
from commitloom.operators.joins import lookup, union_by_name
from commitloom.operators.lateness import with_lateness
from commitloom.runtime import run_concurrently
from commitloom.sources.inputs import load_stream
from commitloom.sources.keyed import KeyedTable
from commitloom.sources.schemas import SCHEMAS
from commitloom.sources.scratch import materialize, scratch_scope
from commitloom.streaming.runner import StreamRun

log = logging.getLogger(__name__)

WALL_CLOCK = "clock"


class ArrivalDeduplicator:
    """Deduplicates a log by ``seq`` across steps and writes the duplicates to ``redelivered``.

    Only rows at or below the ``seq`` high-water mark are checked against those already seen. An
    unseen row in that range arrived out of order and is passed through with a warning.
    """

    def __init__(self, run: StreamRun, table: str):
        self._spark = run.spark
        self._position = run.state_table("position", "seq BIGINT")
        self._seen = KeyedTable(
            run.spark,
            f"{run.state}/seen",
            "seq BIGINT",
            ["seq"],
            ["true AS seen"],
            part="seq",
        )
        self._redelivered = run.output_log("redelivered", SCHEMAS[table])

    def admit(self, step: int, batch: DataFrame) -> DataFrame:
        """Return the rows whose ``seq`` did not appear in an earlier batch."""
        previous_position = self._position.latest(step)
        batch_seqs = batch.select("seq")
        new_position = batch_seqs.union(previous_position).selectExpr("max(seq) AS seq")
        high_water_mark, *_ = run_concurrently(
            self._spark,
            lambda: previous_position.dropna().first(),
            lambda: self._position.write(step, new_position),
            lambda: self._seen.upsert(step, batch_seqs.distinct()),
        )
        if high_water_mark is None:
            return batch
        candidates = batch.filter(f"seq <= {high_water_mark.seq}")
        seen = self._seen.read(step, matching=candidates.select("seq"))
        candidates = materialize(lookup(candidates, seen, ["seq"]))
        self._redelivered.write(step, candidates.filter("seen"))
        out_of_order = candidates.filter("seen IS NULL").drop("seen")
        if n_out_of_order := out_of_order.count():
            log.warning(
                "%d rows of step %d came after rows with a higher seq",
                n_out_of_order,
                step,
            )
        return batch.filter(f"seq > {high_water_mark.seq}").unionByName(out_of_order)


@dataclass(frozen=True)
class ReleasedBatch:
    """The requests released for processing in one step.

    ``requests`` are on time and later in event time than those of all earlier steps. They complete
    the log for all times before ``complete_before_ms``. ``late`` holds the step's late arrivals.
    ``heartbeat_no`` is a SQL expression for the heartbeat that released a request, 0 if none did.
    """

    step: int
    requests: DataFrame
    late: DataFrame
    complete_before_ms: int
    heartbeat_no: str = "0"

    def is_empty(self) -> bool:
        """Return whether the batch has neither on-time nor late requests."""
        return self.requests.union(self.late).isEmpty()


class TimeOrderedLog:
    """Buffers requests until no on-time request can precede them, then passes them to a handler.

    The clock is the maximum event time of any request or heartbeat. Micro-batch ``n`` is step
    ``2n``. If the input ends after it, step ``2n + 1`` flushes the buffer. An input other than
    ``requests`` needs ``decode``, which converts a step's rows into requests.
    """

    def __init__(
        self,
        run: StreamRun,
        lateness_ms: int,
        handler: Callable[[ReleasedBatch], object],
        table: str = "requests",
        decode: Callable[[int, DataFrame], DataFrame] = lambda _, requests: requests,
    ):
        self._run = run
        self._lateness_ms = lateness_ms
        self._handle = handler
        self._table, self._decode = table, decode
        self._arrivals = ArrivalDeduplicator(run, "requests")
        self._clock = run.state_table(
            "clock", "newest_ms BIGINT, released_before_ms BIGINT"
        )
        self._held = run.state_table("held", SCHEMAS["requests"])
        self._heartbeats = run.output_log("heartbeats", SCHEMAS["heartbeats"])

    def drain(self) -> None:
        """Run the stream until it stops."""
        step, finished = self._last_step()
        if step % 2 == 1 and not finished:
            self._release_rest(step)
        self._run.drain(self._source(), self._admit)
        step, finished = self._last_step()
        options = self._run.options
        expects_more_input = (
            options.trigger_interval or options.heartbeats or not options.input_ends
        )
        if step % 2 == 0 and finished and not expects_more_input:
            self._release_rest(step + 1)

    def _source(self) -> DataFrame:
        """Union the input with any heartbeats, so a replayed batch sees the same heartbeats."""
        input_stream = self._run.source(self._table)
        spark = self._run.spark
        if not (location := self._run.options.heartbeats):
            return input_stream
        if location == WALL_CLOCK:
            rate_stream = spark.readStream.format("rate").load()
            heartbeats = rate_stream.selectExpr(
                "int(value + 1) AS heartbeat_no", "timestamp AS ts"
            )
        else:
            heartbeats = load_stream(spark, {"heartbeats": location}, "heartbeats")
        return union_by_name(input_stream, heartbeats.selectExpr("struct(*) AS beat"))

    def _last_step(self) -> tuple[int, bool]:
        """Return the last started step and whether it finished. A step writes the clock first."""
        last_started = max(self._clock.steps(), default=-1)
        return last_started, last_started == max(self._held.steps(), default=-1)

    def _admit(self, batch_id: int, batch: DataFrame) -> None:
        step, options = 2 * batch_id, self._run.options
        input_rows = (
            batch.filter("beat IS NULL").drop("beat") if options.heartbeats else batch
        )
        requests = self._decode(step, input_rows)
        if options.event_time:
            event_time = F.expr(options.event_time).cast("timestamp")
            requests = requests.withColumn("ts", F.coalesce(event_time, "ts"))
        requests, previous_clock = requests.select(
            self._held.columns
        ), self._clock.latest(step)
        new_clock, heartbeat_no = self._advanced(previous_clock, requests), "0"
        if options.heartbeats and (
            options.heartbeats != WALL_CLOCK or input_rows.isEmpty()
        ):
            heartbeats = self._heartbeats.write(step, batch.select("beat.*").dropna())
            heartbeat_no = self._releasing_heartbeat(
                new_clock.fillna(MIN_LONG).first(), heartbeats
            )
            new_clock = self._advanced(new_clock, heartbeats)

        clock, arrivals = run_concurrently(
            self._run.spark,
            lambda: self._clock.write(step, new_clock),
            lambda: materialize(with_lateness(self._arrivals.admit(step, requests))),
        )
        previous_row = previous_clock.fillna(MIN_LONG).first()
        previous_watermark_ms = (
            previous_row.released_before_ms if previous_row else MIN_LONG
        )
        is_late = (
            f"(lateness_ms > {self._lateness_ms} OR {TS_MS} < {previous_watermark_ms}L)"
        )
        on_time = arrivals.filter(f"NOT {is_late}").drop("lateness_ms")
        late = arrivals.filter(is_late).drop("lateness_ms")
        self._release(step, clock, on_time, late, heartbeat_no)

    def _advanced(self, clock: DataFrame, events: DataFrame) -> DataFrame:
        event_times = events.selectExpr(TS_MS, f"{TS_MS} - {self._lateness_ms}")
        return clock.union(event_times).groupBy().max().toDF(*clock.columns)

    def _releasing_heartbeat(self, clock: Row, heartbeats: DataFrame) -> str:
        """Build SQL for the first heartbeat that releases a request still buffered at ``clock``."""
        watermark_expr = (
            f"least({TS_MS} - {self._lateness_ms}, {clock.newest_ms + 1}L) AS before_ms"
        )
        # Collects at most one row per millisecond of allowed lateness.
        first_heartbeats = (
            heartbeats.groupBy(*exprs(watermark_expr))
            .agg(F.min("heartbeat_no"))
            .filter(f"before_ms > {clock.released_before_ms}L")
            .collect()
        )
        cases = ", ".join(
            f"if({TS_MS} < {before_ms}L, {number}, NULL)"
            for before_ms, number in first_heartbeats
        )
        released_by_traffic = f"{TS_MS} < {clock.released_before_ms}L"
        return (
            f"if({released_by_traffic}, 0, least({cases}, NULL))"
            if first_heartbeats
            else "0"
        )

    def _release_rest(self, step: int) -> None:
        final_clock = self._clock.latest(step).selectExpr(
            "newest_ms", "newest_ms + 1 AS released_before_ms"
        )
        empty_df = self._held.latest(step).limit(0)
        with scratch_scope():
            self._release(
                step, self._clock.write(step, final_clock), empty_df, empty_df, "0"
            )

    def _release(
        self,
        step: int,
        clock: DataFrame,
        on_time: DataFrame,
        late: DataFrame,
        heartbeat_no: str,
    ) -> None:
        max_event_time_ms, watermark_ms = clock.fillna(MIN_LONG).first()
        buffered = self._held.latest(step).unionByName(on_time)
        is_ready = f"{TS_MS} < {watermark_ms}L"
        complete_before_ms = min(watermark_ms, max_event_time_ms)
        self._handle(
            ReleasedBatch(
                step, buffered.filter(is_ready), late, complete_before_ms, heartbeat_no
            )
        )
        self._held.write(step, buffered.filter(f"NOT {is_ready}"))

"""Streaming views of the client logs: call outcomes, verdict rates and the load report.

Rows can arrive hours late and must still be counted, so these jobs use no watermark. Instead,
each result is a keyed table in which a micro-batch upserts only the rows it affects.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitloom.functions.requests import STATUS_ACCEPTED, STATUS_REJECTED
from commitloom.functions.sql import exprs
from commitloom.functions.time import (
    CALL_TIMEOUT_MS,
    MINUTE_MS,
    REPORT_INTERVAL_MS,
    REPORT_WINDOW_MS,
    floor_to,
    per_second,
    report_window_ends,
)
from commitloom.operators.correlation import match_calls_to_responses
from commitloom.operators.joins import union_by_name
from commitloom.operators.load_report import (
    REPORT_SCHEMA,
    LATENCY_HISTOGRAM_KEY,
    LATENCY_HISTOGRAM_SCHEMA,
    report,
    build_latency_histogram,
)
from commitloom.runtime import make_portable, run_concurrently
from commitloom.sources.inputs import TableLocations
from commitloom.sources.keyed import KeyedTable
from commitloom.sources.scratch import materialize
from commitloom.streaming.runner import StreamOptions, StreamRun

RATE_SCHEMA = """
    window_end_ms BIGINT, n_committed BIGINT, n_rejected BIGINT,
    committed_per_sec DOUBLE, rejected_per_sec DOUBLE
"""
OUTCOME_SCHEMA = """
    at_ms BIGINT, call_id BIGINT, request_uid STRING, sent_at TIMESTAMP, request_type STRING,
    transfer_id BIGINT, timed_out BOOLEAN, response_id BIGINT, status INT, latency_us BIGINT
"""
RECEIVED_RESPONSE_SCHEMA = """
    at_ms BIGINT, response_id BIGINT, request_uid STRING, received_at TIMESTAMP, status INT
"""
_CALL_COLUMNS = ("call_id", "request_uid", "sent_at", "request_type", "transfer_id")
_RESPONSE_COLUMNS = ("response_id", "request_uid", "received_at", "status")


class Correlator:
    """Maintains ``outcomes``, each call's best response so far, and a table of all responses.

    Either stream may run ahead, so a call is marked as timed out only until its response arrives.
    Both tables are bucketed by minute, which lets a batch skip the history it cannot affect.
    """

    def __init__(self, run: StreamRun, timeout_ms: int):
        def create_bucketed_table(path: str, schema: str, id_column: str) -> KeyedTable:
            return KeyedTable(
                run.spark,
                path,
                schema,
                ["at_ms", id_column],
                part=_floor_to_minute("at_ms"),
            )

        self._run, self._timeout_ms = run, timeout_ms
        self._heard = create_bucketed_table(
            f"{run.state}/heard", RECEIVED_RESPONSE_SCHEMA, "response_id"
        )
        self.outcomes = create_bucketed_table(
            f"{run.output}/outcomes", OUTCOME_SCHEMA, "call_id"
        )

    def source(self) -> DataFrame:
        """Return the union of the call and response streams."""
        calls = self._run.source("client_calls")
        responses = self._run.source("responses")
        return union_by_name(
            calls.selectExpr("unix_millis(sent_at) AS at_ms", *_CALL_COLUMNS),
            responses.selectExpr(
                "unix_millis(received_at) AS at_ms", *_RESPONSE_COLUMNS
            ),
        )

    def update(self, step: int, batch_df: DataFrame) -> DataFrame:
        """Recompute, upsert and return the outcomes of all calls a batch contains or may answer."""

        def get_minute_buckets(end_ms: str) -> DataFrame:
            start_ms = _floor_to_minute(f"(at_ms - {self._timeout_ms})")
            return batch_df.selectExpr(
                f"explode(sequence({start_ms}, {end_ms}, {MINUTE_MS})) AS part"
            )

        # The range must cover all responses to every call read, even one at the end of its minute.
        response_buckets = get_minute_buckets(
            f"{_floor_to_minute('at_ms')} + {MINUTE_MS + self._timeout_ms}"
        )
        request_uids = batch_df.select("request_uid")
        new_responses = batch_df.filter("response_id IS NOT NULL")
        responses = union_by_name(
            new_responses, self._heard.read(step, request_uids, response_buckets)
        )
        calls = union_by_name(
            batch_df.filter("call_id IS NOT NULL"),
            self.outcomes.read(step, request_uids, get_minute_buckets("at_ms")),
        )
        updated_outcomes = match_calls_to_responses(
            calls,
            responses,
            "at_ms",
            "request_type",
            "transfer_id",
            timeout_ms=self._timeout_ms,
        )
        stored_df, _ = run_concurrently(
            self._run.spark,
            lambda: self.outcomes.upsert(step, updated_outcomes),
            lambda: self._heard.upsert(step, new_responses.distinct()),
        )
        return stored_df


def _floor_to_minute(timestamp_ms: str) -> str:
    return floor_to(timestamp_ms, MINUTE_MS)


def stream_correlate_responses(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    options: StreamOptions | None = None,
    timeout_ms: int = CALL_TIMEOUT_MS,
) -> DataFrame:
    """Match the call stream with the response stream, keeping one row per call in ``outcomes``."""
    run = StreamRun(spark, data, output, options)
    correlator = Correlator(run, timeout_ms)
    run.drain(correlator.source(), correlator.update)
    return correlator.outcomes.read().select(
        "call_id", "request_uid", "timed_out", "response_id", "status", "latency_us"
    )


def stream_load_metrics(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    options: StreamOptions | None = None,
    timeout_ms: int = CALL_TIMEOUT_MS,
) -> DataFrame:
    """Incrementally maintain ``load_report`` from the call and response streams.

    A late row can change a call's response or a transfer's start time. The affected transfers'
    counts are therefore retracted and recomputed, and only the windows that change are rewritten.
    """
    run = StreamRun(spark, data, output, options)
    correlator = Correlator(run, timeout_ms)
    histogram = KeyedTable(
        spark,
        f"{run.state}/tallies",
        LATENCY_HISTOGRAM_SCHEMA,
        LATENCY_HISTOGRAM_KEY,
        ["sum(n) AS n"],
    )
    report_table = KeyedTable(
        spark, f"{run.output}/load_report", REPORT_SCHEMA, ["window_end_ms"]
    )
    # A copy of the outcomes keyed by transfer. A call without a transfer uses its own ID as the unit.
    outcomes_by_unit = KeyedTable(
        spark,
        f"{run.state}/by_unit",
        f"unit BIGINT, {OUTCOME_SCHEMA}",
        ["unit", "call_id"],
    )

    def process_batch(step: int, batch_df: DataFrame) -> None:
        changed_outcomes = correlator.update(step, batch_df).withColumn(
            "unit", F.nvl("transfer_id", "call_id")
        )
        previous_outcomes, _ = run_concurrently(
            spark,
            lambda: materialize(
                outcomes_by_unit.read(step, matching=changed_outcomes.select("unit"))
            ),
            lambda: outcomes_by_unit.upsert(step, changed_outcomes),
        )
        current_outcomes = union_by_name(
            changed_outcomes,
            previous_outcomes.join(changed_outcomes, "call_id", "left_anti"),
        )
        grouped_deltas = union_by_name(
            build_latency_histogram(current_outcomes),
            build_latency_histogram(previous_outcomes).withColumn("n", -F.col("n")),
        ).groupBy(*LATENCY_HISTOGRAM_KEY)
        net_deltas = histogram.upsert(
            step, grouped_deltas.agg(F.sum("n").alias("n")).filter("n <> 0")
        )

        window_ends_sql = f"explode({report_window_ends('slot_ms')}) AS window_end_ms"
        stale_windows = net_deltas.selectExpr(window_ends_sql).distinct()
        start_ms = f"window_end_ms - {REPORT_WINDOW_MS}"
        end_ms = "window_end_ms - 1"
        slots = stale_windows.selectExpr(
            f"explode(sequence({start_ms}, {end_ms}, {REPORT_INTERVAL_MS})) AS slot_ms"
        )
        recomputed_windows = report(histogram.read(step + 1, matching=slots))
        report_table.upsert(
            step, recomputed_windows.join(stale_windows, "window_end_ms", "left_semi")
        )

    run.drain(correlator.source(), process_batch)
    return report_table.read().filter("committed_per_sec + rejected_per_sec > 0")


def stream_outcome_rates(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Maintain ``rates``: commits and rejections per second in 30s windows sliding every 5s.

    Responses are counted however late they arrive, so deduplication state is never evicted.
    """
    run = StreamRun(spark, data, output, options)
    rates = KeyedTable(spark, f"{run.output}/rates", RATE_SCHEMA, ["window_end_ms"])
    verdicts = (
        run.source("responses")
        .filter(f"status IN ({STATUS_ACCEPTED}, {STATUS_REJECTED})")
        .select("response_id", "received_at", "status")
    )
    verdicts = verdicts.mapInArrow(
        make_portable(_deduplicate_within_partition), verdicts.schema
    )
    window_duration = f"{REPORT_WINDOW_MS} milliseconds"
    slide_duration = f"{REPORT_INTERVAL_MS} milliseconds"
    counts = (
        verdicts.dropDuplicates(["response_id", "received_at"])
        .groupBy(F.window("received_at", window_duration, slide_duration))
        .agg(
            *exprs(
                f"count_if(status = {STATUS_ACCEPTED}) AS n_committed",
                f"count_if(status = {STATUS_REJECTED}) AS n_rejected",
            )
        )
        .selectExpr(
            "unix_millis(window.end) AS window_end_ms",
            "n_committed",
            "n_rejected",
            f"{per_second('n_committed')} AS committed_per_sec",
            f"{per_second('n_rejected')} AS rejected_per_sec",
        )
    )
    run.drain(counts, rates.upsert, mode="update")
    return rates.read()


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to avoid skew.

    Streaming deduplication alone would send all duplicates of a row to one task.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(batch.column_names).aggregate(
            []
        ).to_batches()

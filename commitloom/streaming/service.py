"""Streaming transaction service: validate commits, persist writes and emit responses."""

from dataclasses import replace
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.requests import REQUEST_ERROR
from commitloom.functions.time import CALL_TIMEOUT_MS
from commitloom.operators.entries import flatten_entries
from commitloom.operators.incremental import IncrementalValidator
from commitloom.operators.joins import union_by_name
from commitloom.operators.lateness import reject_late_commits
from commitloom.operators.reads import explode_read_keys
from commitloom.operators.responses import (
    RESPONSE_SCHEMA,
    cluster_by_destination,
    build_replay_responses,
)
from commitloom.runtime import run_concurrently
from commitloom.sources.balance_store import BalanceStore, Store
from commitloom.sources.inputs import TableLocations, load
from commitloom.sources.request_frames import parse_frames
from commitloom.sources.schemas import quarantine_schema
from commitloom.sources.scratch import materialize
from commitloom.sources.tables import read_table
from commitloom.streaming.ordering import (
    ArrivalDeduplicator,
    ReleasedBatch,
    TimeOrderedLog,
)
from commitloom.streaming.runner import StreamOptions, StreamRun


class Service:
    """Responds to the requests in each released batch and keeps a store up to date.

    Each step persists its ``verdicts`` and the amounts it read from the store before it applies
    accepted writes and writes ``responses``. A replayed step therefore gives the same responses
    even if the store keeps no history. ``store`` may also be the path to a store.
    """

    def __init__(self, run: StreamRun, balances: DataFrame, store: Store | str | None):
        if store is None or isinstance(store, str | PathLike):
            store = BalanceStore(run.spark, str(store or f"{run.output}/balances"))
        store.start_from(balances)
        self._spark = run.spark
        self._store = store
        self._validator = _validator(run, "requests")
        self._found = run.state_table(
            "found", "account_key STRING, amount DOUBLE, stamp BIGINT"
        )
        self._responses = run.output_log(
            "responses", f"{RESPONSE_SCHEMA}, heartbeat_no INT"
        )
        self._quarantine = run.output_log("quarantine", quarantine_schema("requests"))

    def serve(self, batch: ReleasedBatch) -> None:
        """Validate a step's commits, apply the accepted writes and write the responses."""
        if batch.is_empty():
            return
        step = batch.step
        requests = batch.requests
        late = batch.late
        read_keys = explode_read_keys(requests).select("account_key")
        (verdicts, writes), stored_balances = run_concurrently(
            self._spark,
            lambda: self._validator.decide(step, requests, reject_late_commits(late)),
            lambda: self._stored_before(step, read_keys),
        )
        responses = build_replay_responses(
            union_by_name(requests, late.filter("request_type = 'COMMIT'")),
            verdicts,
            union_by_name(
                writes, self._validator.last_writes.read(step, matching=read_keys)
            ),
            stored_balances,
        )
        heartbeat_numbers = requests.selectExpr(
            "seq", f"{batch.heartbeat_no} AS heartbeat_no"
        )
        responses = responses.join(
            heartbeat_numbers.filter("heartbeat_no <> 0"), "seq", "left"
        ).fillna(0, "heartbeat_no")
        quarantined = union_by_name(
            late.selectExpr("*", "'LATE' AS reason"),
            requests.selectExpr("*", f"{REQUEST_ERROR} AS reason").filter(
                "reason IS NOT NULL"
            ),
        )
        run_concurrently(
            self._spark,
            lambda: self._store.apply(step, writes),
            lambda: self._responses.write(step, cluster_by_destination(responses)),
            lambda: self._quarantine.write(step, quarantined),
        )

    def response_entries(self) -> DataFrame:
        """Return one row per entry of every response written so far."""
        header_cols = ("request_uid", "response_host", "response_port", "status")
        entries = flatten_entries(self._responses.read())
        return entries.select(
            "seq", "pos", *header_cols, "account_key", "amount", "heartbeat_no"
        )

    def _stored_before(self, step: int, keys: DataFrame) -> DataFrame:
        if step in self._found.steps():
            return self._found.latest(step + 1)
        return self._found.write(step, self._store.lookup(keys.distinct()))


def stream_transaction_service(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    options: StreamOptions | None = None,
    lateness_ms: int = CALL_TIMEOUT_MS,
    store: Store | str | None = None,
) -> DataFrame:
    """Run the full service on the request stream and return its response entries.

    Each step persists its ``verdicts`` before it merges accepted writes into the store, by default
    ``balances``, and writes ``responses``. Late and malformed requests go to ``quarantine``; of
    these, only late commits get a response, which is a rejection.
    """
    run = StreamRun(spark, data, output, options)
    service = Service(run, load(spark, data, "balances"), store)
    TimeOrderedLog(run, lateness_ms, service.serve).drain()
    return service.response_entries().drop("heartbeat_no")


def stream_live_service(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    options: StreamOptions | None = None,
    lateness_ms: int = CALL_TIMEOUT_MS,
    store: Store | str | None = None,
) -> DataFrame:
    """Run the service on an unbounded stream of wire-format requests that may go idle.

    Writes the tables of ``stream_transaction_service``, unparseable frames to ``broken_frames``,
    and the consumed ``heartbeats``. Without further traffic, only a heartbeat releases a buffered
    request; ``heartbeat_no`` in each response identifies that heartbeat.
    """
    run = StreamRun(
        spark, data, output, replace(options or StreamOptions(), input_ends=False)
    )
    service = Service(run, load(spark, data, "balances"), store)
    frame_quarantine = run.output_log(
        "broken_frames", quarantine_schema("request_frames")
    )

    def decode_frames(step: int, frames: DataFrame) -> DataFrame:
        parsed = materialize(parse_frames(frames))
        frame_quarantine.write(step, parsed.filter("reason IS NOT NULL"))
        valid = parsed.filter("reason IS NULL")
        return valid.selectExpr("*", "frame_id AS seq", "received_at AS ts")

    TimeOrderedLog(
        run, lateness_ms, service.serve, "request_frames", decode_frames
    ).drain()
    return service.response_entries().withColumnRenamed("seq", "frame_id")


def stream_commit_verdicts(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    options: StreamOptions | None = None,
    lateness_ms: int = CALL_TIMEOUT_MS,
) -> DataFrame:
    """Validate commits continuously in event-time order, appending to ``verdicts``.

    A commit that arrives too late to be processed in order is rejected as LATE. Verdicts are final.
    """
    run = StreamRun(spark, data, output, options)
    validator = _validator(run, "requests")

    def validate_batch(batch: ReleasedBatch) -> None:
        if not batch.is_empty():
            validator.decide(
                batch.step, batch.requests, reject_late_commits(batch.late)
            )

    TimeOrderedLog(run, lateness_ms, validate_batch).drain()
    return validator.verdicts.read()


def stream_versioned_verdicts(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    options: StreamOptions | None = None,
    last_writes: str | None = None,
) -> DataFrame:
    """Validate the stream of resolved requests as they arrive, appending to ``verdicts``.

    Files are processed in arrival order, even if an earlier file had higher ``seq`` values.
    Pass a previous validator's ``last_writes`` table to initialize the state from it.
    """
    run = StreamRun(spark, data, output, options)
    validator = _validator(run, "resolved_requests")
    deduplicator = ArrivalDeduplicator(run, "resolved_requests")
    if last_writes:
        seed_exprs = ("last_write_ms AS stamp", "double(NULL) AS amount")
        validator.last_writes.seed(
            read_table(spark, last_writes).selectExpr("*", *seed_exprs)
        )
    run.drain(
        run.source("resolved_requests"),
        lambda step, batch: validator.decide(step, deduplicator.admit(step, batch)),
    )
    return validator.verdicts.read()


def _validator(run: StreamRun, log_table: str) -> IncrementalValidator:
    return IncrementalValidator(
        run.spark, run.state, f"{run.output}/verdicts", log_table
    )

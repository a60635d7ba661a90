"""Streaming jobs that buffer the reads of open transactions until they commit or expire."""

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.requests import HAS_TRANSACTION_ID, IS_READ
from commitloom.functions.time import CALL_TIMEOUT_MS, CLEANUP_INTERVAL_MS
from commitloom.operators.expiry import find_uncommitted_reads
from commitloom.operators.gather import gather, summarize_reads, summarize_transactions
from commitloom.operators.incremental import OpenReadStore
from commitloom.operators.joins import union_by_name
from commitloom.runtime import run_concurrently
from commitloom.sources.inputs import TableLocations
from commitloom.sources.schemas import SCHEMAS, quarantine_schema
from commitloom.sources.scratch import materialize
from commitloom.sources.tables import cluster_for_write
from commitloom.streaming.ordering import ReleasedBatch, TimeOrderedLog
from commitloom.streaming.runner import StreamOptions, StreamRun

TRANSACTION_REQUEST_SCHEMA = (
    f"commit_seq BIGINT, commit_ms BIGINT, ts_ms BIGINT, {SCHEMAS['requests']}"
)
EXPIRY_SCHEMA = """
    transaction_id STRING, opened_ms BIGINT, deadline_ms BIGINT, n_reads BIGINT, n_keys BIGINT
"""


def stream_gather_transactions(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    options: StreamOptions | None = None,
    lateness_ms: int = CALL_TIMEOUT_MS,
) -> DataFrame:
    """Group each transaction's requests and write them to ``transactions`` once it commits.

    A READ that precedes its COMMIT in event time but arrives after it is still included, unless it
    is late; late requests go to ``quarantine``. Returns the size of each transaction.
    """
    run = StreamRun(spark, data, output, options)
    open_reads = OpenReadStore(spark, f"{run.state}/open_reads")
    transactions = run.output_log("transactions", TRANSACTION_REQUEST_SCHEMA)
    quarantine = run.output_log("quarantine", quarantine_schema("requests"))

    def process_batch(batch: ReleasedBatch) -> None:
        step = batch.step
        committed, read_changes = open_reads.gather(
            step, batch.requests.filter(HAS_TRANSACTION_ID)
        )
        run_concurrently(
            spark,
            lambda: transactions.write(
                step, cluster_for_write(committed, "commit_seq", "ts_ms", "seq")
            ),
            lambda: open_reads.upsert(step, read_changes),
            lambda: quarantine.write(
                step, batch.late.selectExpr("*", "'LATE' AS reason")
            ),
        )

    TimeOrderedLog(run, lateness_ms, process_batch).drain()
    return summarize_transactions(transactions.read()).drop("n_unread_writes")


def stream_expire_transactions(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    options: StreamOptions | None = None,
    lateness_ms: int = CALL_TIMEOUT_MS,
    cleanup_ms: int = CLEANUP_INTERVAL_MS,
) -> DataFrame:
    """Write transactions that do not commit within the cleanup interval to ``expiries``.

    The interval starts at a transaction's first READ. Only the reads of transactions that are
    neither committed nor expired are retained, so the state stays bounded.
    """
    run = StreamRun(spark, data, output, options)
    open_reads = run.state_table("open_reads", SCHEMAS["requests"])
    expiries = run.output_log("expiries", EXPIRY_SCHEMA)

    def expire_transactions(batch: ReleasedBatch) -> None:
        requests = union_by_name(
            open_reads.latest(batch.step), batch.requests.filter(HAS_TRANSACTION_ID)
        )
        uncommitted = find_uncommitted_reads(
            materialize(gather(requests).filter(IS_READ)), cleanup_ms
        )
        is_expired = f"deadline_ms < {batch.complete_before_ms}L"
        expired = summarize_reads(
            uncommitted.filter(is_expired), "transaction_id", "opened_ms", "deadline_ms"
        )
        run_concurrently(
            spark,
            lambda: expiries.write(batch.step, expired),
            lambda: open_reads.write(
                batch.step, uncommitted.filter(f"NOT {is_expired}")
            ),
        )

    TimeOrderedLog(run, lateness_ms, expire_transactions).drain()
    return expiries.read()

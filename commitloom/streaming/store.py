"""Streaming jobs that serve reads from the balance store and upsert writes into it."""

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.versions import HAS_VALID_STAMP, STORED_AMOUNT
from commitloom.operators.entries import flatten_entries
from commitloom.operators.reads import explode_read_keys, read_snapshot
from commitloom.operators.responses import (
    NEEDS_READ_RESPONSE,
    RESPONSE_SCHEMA,
    cluster_by_destination,
    build_read_responses,
)
from commitloom.operators.versions import (
    opening_versions,
    find_invalid_writes,
    with_stored_stamp,
)
from commitloom.runtime import run_concurrently
from commitloom.sources.balance_store import BalanceStore
from commitloom.sources.inputs import TableLocations, load, load_balances
from commitloom.sources.keyed import KeyedTable
from commitloom.sources.schemas import quarantine_schema
from commitloom.streaming.runner import StreamOptions, StreamRun


def stream_answer_reads(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Serve each read immediately from the current balance table, appending to ``responses``.

    Reads do not wait for validation and are never treated as late. Returns the response entries.
    """
    run = StreamRun(spark, data, output, options)
    responses = run.output_log("responses", RESPONSE_SCHEMA)
    answered = KeyedTable(
        spark, f"{run.state}/answered", "seq BIGINT, status INT", ["seq"], part="seq"
    )

    def serve_reads(step: int, batch: DataFrame) -> None:
        already_answered = answered.read(step, matching=batch.select("seq"))
        reads = batch.dropDuplicates(["seq"]).join(already_answered, "seq", "left_anti")
        balances = load_balances(
            spark, data, explode_read_keys(batch).select("account_key")
        )
        amounts = read_snapshot(explode_read_keys(reads), opening_versions(balances))
        answered.upsert(
            step,
            responses.write(
                step, cluster_by_destination(build_read_responses(reads, amounts))
            ),
        )

    run.drain(run.source("requests").filter(NEEDS_READ_RESPONSE), serve_reads)
    header_cols = ("seq", "destination", "request_uid", "status")
    return flatten_entries(responses.read().select(*header_cols, "entries"))


def stream_upsert_balances(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Upsert the write feed into ``balances``, ignoring stale and replayed writes.

    Writes without a positive stamp go to ``quarantine``. Returns the stored table, with the number
    of writes applied to each key.
    """
    run = StreamRun(spark, data, output, options)
    store = BalanceStore(spark, f"{run.output}/balances")
    store.start_from(load(spark, data, "balances"))
    quarantine = KeyedTable(
        spark,
        f"{run.output}/quarantine",
        quarantine_schema("store_writes"),
        ["write_id"],
    )

    def upsert_batch(step: int, batch: DataFrame) -> None:
        valid_writes = batch.filter(HAS_VALID_STAMP).selectExpr(
            "write_id", "account_key", f"{STORED_AMOUNT} AS amount", "stamp"
        )
        stored = store.read(step, matching=valid_writes.select("account_key"))
        newer_writes = with_stored_stamp(valid_writes, stored).filter(
            "stamp > coalesce(stored_stamp, 0)"
        )
        run_concurrently(
            spark,
            lambda: store.apply(step, newer_writes),
            lambda: quarantine.upsert(step, find_invalid_writes(batch)),
        )

    run.drain(run.source("store_writes"), upsert_batch)
    return store.read().withColumnRenamed("n_writes", "n_applied")

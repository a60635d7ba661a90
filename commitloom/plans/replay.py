"""Replay a request log against the balance store, as a single batch or in hourly increments."""

from itertools import accumulate
from operator import xor

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.amounts import TOLERANCE, to_money
from commitloom.functions.requests import (
    STATUS_ACCEPTED,
    REQUEST_ERROR,
    STATUS_REJECTED,
    TS_MS,
)
from commitloom.functions.sql import exprs
from commitloom.functions.time import HOUR_MS, floor_to
from commitloom.operators.entries import flatten_entries
from commitloom.operators.incremental import IncrementalValidator
from commitloom.operators.joins import union_by_name
from commitloom.operators.reads import read_replayed
from commitloom.operators.responses import (
    cluster_by_destination,
    build_replay_responses,
)
from commitloom.operators.validator import validate_requests
from commitloom.operators.versions import (
    apply_writes,
    as_balances,
    opening_versions,
    require_unique_keys,
)
from commitloom.runtime import run_concurrently
from commitloom.sources.balance_store import BalanceStore
from commitloom.sources.inputs import (
    FILE_METADATA_TYPE,
    TableLocations,
    list_files,
    load,
    load_files,
    load_hour,
)
from commitloom.sources.scratch import materialize, output_folder, scratch_scope
from commitloom.sources.steps import StepTable
from commitloom.sources.tables import publish

HOUR_SUMMARY_SCHEMA = """
    hour_ms BIGINT, n_requests BIGINT, n_committed BIGINT, n_rejected BIGINT,
    keys_written BIGINT, store_rows BIGINT, files_so_far BIGINT
"""


def replay_transaction_log(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Replay the full request log against the store and return the closing balances.

    Publishes ``verdicts``, ``responses``, ``quarantine`` (malformed requests) and ``balances``,
    which can be used as the opening balances for the next log.
    """
    output = output_folder(spark, output)
    requests = load(spark, data, "requests")
    balances = load(spark, data, "balances")
    require_unique_keys(balances)
    store = opening_versions(balances)
    malformed = requests.selectExpr("*", f"{REQUEST_ERROR} AS reason").filter(
        "reason IS NOT NULL"
    )

    with scratch_scope():
        validation = validate_requests(requests)
        verdicts = publish(validation.verdicts(), f"{output}/verdicts")
        writes = validation.accepted_writes()
        responses = cluster_by_destination(
            build_replay_responses(requests, verdicts, writes, store)
        )
        closing_balances = as_balances(apply_writes(store, writes), "stamp", "n_writes")
        published, _, _ = run_concurrently(
            spark,
            lambda: publish(closing_balances, f"{output}/balances"),
            lambda: publish(responses, f"{output}/responses"),
            lambda: publish(malformed.dropDuplicates(["seq"]), f"{output}/quarantine"),
        )
    return published.select("account_key", "amount", "stamp", "n_writes")


def replayed_reads(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Return the amount and version each replayed read sees, and the writer of that version."""
    requests = load(spark, data, "requests")
    store = opening_versions(load(spark, data, "balances"))
    return read_replayed(requests, validate_requests(requests).accepted_writes(), store)


def build_responses(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Write the client ``responses`` for a replayed log and return their flattened entries."""
    requests = load(spark, data, "requests")
    store = opening_versions(load(spark, data, "balances"))
    validation = validate_requests(requests)
    responses = build_replay_responses(
        requests, validation.verdicts(), validation.accepted_writes(), store
    )
    published = publish(
        cluster_by_destination(responses), f"{output_folder(spark, output)}/responses"
    )
    return flatten_entries(published.drop("response_host", "response_port"))


def check_conservation(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Check that replaying the log preserves the total balance, an invariant of transfers."""
    store = opening_versions(load(spark, data, "balances"))
    validation = validate_requests(load(spark, data, "requests"))
    closing_balances = apply_writes(store, validation.accepted_writes())
    metric_inputs = union_by_name(
        store.selectExpr(f"{to_money('amount')} AS opening"),
        closing_balances.selectExpr(f"{to_money('amount')} AS closing", "n_writes"),
        validation.verdicts().select("status"),
    )
    return metric_inputs.selectExpr(
        "coalesce(sum(opening), 0) AS opening_total",
        "coalesce(sum(closing), 0) AS closing_total",
        "closing_total - opening_total AS drift",
        f"abs(drift) <= {TOLERANCE} AS conserved",
        "count(closing) AS n_keys",
        "count_if(n_writes > 0) AS n_keys_written",
        f"count_if(status = {STATUS_ACCEPTED}) AS n_committed",
    )


def replay_hourly_increments(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Replay the request log incrementally in hourly batches and return a summary per hour.

    Resumes from the first hour that is incomplete or has received new files since it was
    processed. Only new files are scanned to find that hour.
    """
    output = output_folder(spark, output)
    summaries = _hour_summaries(spark, output)
    processed_hashes = dict(
        summaries.read().select("hour_ms", "files_so_far").collect()
    )
    for hour_ms, cumulative_hash in _hash_files_by_hour(spark, data, output).items():
        if processed_hashes.get(hour_ms) != cumulative_hash:
            _replay_hour(spark, data, output, hour_ms, cumulative_hash)
    return summaries.read().drop("files_so_far")


def replay_hour(
    spark: SparkSession, data: TableLocations, output: str, hour_ms: int
) -> DataFrame:
    """Replay one UTC hour of requests on top of the earlier hours and return its summary.

    Adds to ``verdicts`` and ``balances``, and saves last writes and open reads under ``state``.
    The summary is written last as the completion marker. Reruns are idempotent: an hour starts
    from the same state and overwrites only its own output, preserving every hour's changes.
    """
    if hour_ms % HOUR_MS:
        raise ValueError(f"{hour_ms} is not the start of an hour.")
    cumulative_hash = _hash_files_by_hour(spark, data, output).get(hour_ms, 0)
    return _replay_hour(spark, data, output, hour_ms, cumulative_hash)


def _replay_hour(
    spark: SparkSession,
    data: TableLocations,
    output: str,
    hour_ms: int,
    cumulative_hash: int,
) -> DataFrame:
    balances = load(spark, data, "balances")
    validator = IncrementalValidator(spark, f"{output}/state", f"{output}/verdicts")
    store = BalanceStore(spark, f"{output}/balances")
    summaries = _hour_summaries(spark, output)
    store.start_from(balances)
    if summaries.steps(before=hour_ms):
        previous_row_count = summaries.latest(before=hour_ms).select("store_rows")
    else:
        previous_row_count = balances.selectExpr("count(*) AS store_rows")

    with scratch_scope():
        requests = materialize(load_hour(spark, data, hour_ms))
        verdicts, writes = validator.decide(hour_ms, requests)
        upserted_keys = store.apply(hour_ms, writes).select("account_key")
        # The row count grows by the number of upserted keys, minus those that already existed.
        metric_inputs = union_by_name(
            previous_row_count,
            requests.select("seq").distinct(),
            verdicts.select("status"),
            upserted_keys.selectExpr("account_key", "1L AS store_rows"),
            store.read(before=hour_ms, matching=upserted_keys).selectExpr(
                "-1L AS store_rows"
            ),
        )
        summary = metric_inputs.selectExpr(
            f"{hour_ms}L AS hour_ms",
            "count(seq) AS n_requests",
            f"count_if(status = {STATUS_ACCEPTED}) AS n_committed",
            f"count_if(status = {STATUS_REJECTED}) AS n_rejected",
            "count(account_key) AS keys_written",
            "sum(store_rows) AS store_rows",
            f"{cumulative_hash}L AS files_so_far",
        )
        return summaries.write(hour_ms, summary).drop("files_so_far")


def _hash_files_by_hour(
    spark: SparkSession, data: TableLocations, output: str
) -> dict[int, int]:
    """Map each log hour, in order, to a hash of the file metadata up to and including that hour."""
    manifest = StepTable(
        spark, f"{output}/state/files", f"file {FILE_METADATA_TYPE}, hour_ms BIGINT"
    )
    input_files, known_files = list_files(spark, data, "requests"), manifest.read()
    # Safe to collect: the result is no larger than the file listing Spark holds to plan a scan.
    if new_paths := [
        row.file.file_path
        for row in input_files.join(known_files, "file", "left_anti").collect()
    ]:
        new_entries = load_files(spark, data, "requests", new_paths).selectExpr(
            "file", f"{floor_to(TS_MS, HOUR_MS)} AS hour_ms"
        )
        known_files = union_by_name(
            known_files, manifest.write(len(manifest.steps()), new_entries.distinct())
        )
    current_files = known_files.join(input_files, "file", "left_semi")
    hashes = current_files.groupBy("hour_ms").agg(
        *exprs("bit_xor(xxhash64(file, hour_ms))")
    )
    hash_by_hour = dict(sorted(hashes.collect()))
    return dict(zip(hash_by_hour, accumulate(hash_by_hour.values(), xor)))


def _hour_summaries(spark: SparkSession, output: str) -> StepTable:
    return StepTable(spark, f"{output}/hours", HOUR_SUMMARY_SCHEMA)

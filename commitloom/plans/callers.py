"""Client-side service metrics: responses, timeouts, retries, outages and load."""

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.sql import exprs
from commitloom.functions.time import (
    CALL_TIMEOUT_MS,
    HOUR_MS,
    REPORT_INTERVAL_MS,
    floor_to,
)
from commitloom.operators import load_report
from commitloom.operators.correlation import (
    ANSWERED_MS,
    SENT_MS,
    WAS_COMMITTED,
    WAS_REJECTED,
    match_calls_to_responses,
)
from commitloom.operators.joins import lookup
from commitloom.sources.inputs import TableLocations, load
from commitloom.sources.scratch import materialize, output_folder, scratch_scope
from commitloom.sources.tables import publish


def load_calls_with_responses(
    spark: SparkSession, data: TableLocations, timeout_ms: int, *columns: str
) -> DataFrame:
    """Load client calls joined to their responses, including the given extra columns."""
    calls = load(spark, data, "client_calls")
    responses = load(spark, data, "responses")
    return match_calls_to_responses(calls, responses, *columns, timeout_ms=timeout_ms)


def correlate_responses(
    spark: SparkSession, data: TableLocations, timeout_ms: int = CALL_TIMEOUT_MS
) -> DataFrame:
    """Match each call to its response and flag the calls that timed out."""
    return load_calls_with_responses(spark, data, timeout_ms, "request_type").drop(
        "sent_at"
    )


def ignored_responses(
    spark: SparkSession, data: TableLocations, timeout_ms: int = CALL_TIMEOUT_MS
) -> DataFrame:
    """List unused responses: unmatched, dated before the call, late, conflicting or duplicate."""
    calls = materialize(load_calls_with_responses(spark, data, timeout_ms))
    used_response_ids = calls.select("response_id").distinct()
    first_calls = calls.groupBy("request_uid").agg(
        *exprs(
            "min(call_id) AS call_id",
            "min_by(unix_micros(sent_at), call_id) AS sent_us",
            "min_by(status, call_id) AS answer_status",
        )
    )
    unused_responses = (
        load(spark, data, "responses")
        .dropDuplicates(["response_id"])
        .join(used_response_ids, "response_id", "left_anti")
    )
    return lookup(unused_responses, first_calls, ["request_uid"]).selectExpr(
        "response_id",
        "request_uid",
        "status",
        "call_id",
        f"""CASE
            WHEN call_id IS NULL THEN 'NO_CALL'
            WHEN unix_micros(received_at) < sent_us THEN 'BEFORE_CALL'
            WHEN unix_micros(received_at) > sent_us + {timeout_ms * 1000} THEN 'AFTER_TIMEOUT'
            WHEN status <> answer_status THEN 'CONTRADICTS'
            ELSE 'DUPLICATE'
        END AS reason""",
    )


def retry_chains(
    spark: SparkSession, data: TableLocations, timeout_ms: int = CALL_TIMEOUT_MS
) -> DataFrame:
    """Summarize attempts, rejections, timeouts and time to commit for each transfer."""
    return (
        load_calls_with_responses(
            spark, data, timeout_ms, "request_type", "transfer_id"
        )
        .filter("transfer_id IS NOT NULL")
        .groupBy("transfer_id")
        .agg(
            *exprs(
                "count_if(request_type = 'READ') AS n_attempts",
                "count_if(request_type = 'COMMIT') AS n_commits",
                f"count_if({WAS_REJECTED}) AS n_rejected",
                "count_if(timed_out) AS n_timeouts",
                f"min({SENT_MS}) AS started_ms",
                f"min(if({WAS_COMMITTED}, {ANSWERED_MS}, NULL)) AS committed_ms",
            )
        )
        .selectExpr("*", "committed_ms - started_ms AS duration_ms")
    )


def host_service_levels(
    spark: SparkSession, data: TableLocations, timeout_ms: int = CALL_TIMEOUT_MS
) -> DataFrame:
    """Report hourly call counts, timeouts, commit outcomes and latency for each client host."""
    calls = load_calls_with_responses(
        spark, data, timeout_ms, "request_type", "response_host", "response_port"
    )
    return calls.groupBy(
        *exprs(
            "coalesce(response_host, '') AS response_host",
            f"{floor_to(SENT_MS, HOUR_MS)} AS hour_ms",
        )
    ).agg(
        *exprs(
            "count(*) AS n_calls",
            "count(DISTINCT response_port) AS n_ports",
            "count_if(timed_out) AS n_timeouts",
            f"count_if({WAS_COMMITTED}) AS n_committed",
            f"count_if({WAS_REJECTED}) AS n_rejected",
            "avg(latency_us) AS avg_latency_us",
            "max(latency_us) AS max_latency_us",
        )
    )


def outage_intervals(
    spark: SparkSession, data: TableLocations, timeout_ms: int = CALL_TIMEOUT_MS
) -> DataFrame:
    """Detect service outages from call timeouts.

    A reporting interval is down if more than half of its calls timed out. Consecutive down
    intervals form one outage; intervals with no calls do not end it.
    """
    counts_by_slot_and_host = materialize(
        load_calls_with_responses(spark, data, timeout_ms, "response_host")
        .groupBy(
            *exprs(
                f"{floor_to(SENT_MS, REPORT_INTERVAL_MS)} AS slot_ms",
                "if(timed_out, response_host, NULL) AS silenced_host",
            )
        )
        .agg(*exprs("count(*) AS n_calls", "count_if(timed_out) AS n_timeouts"))
    )
    # The unpartitioned window processes only one row per interval, regardless of call volume.
    down_slots = (
        counts_by_slot_and_host.groupBy("slot_ms")
        .agg(*exprs("2 * sum(n_timeouts) > sum(n_calls) AS down"))
        .selectExpr("*", "count_if(NOT down) OVER (ORDER BY slot_ms) AS outage")
        .filter("down")
    )
    return (
        lookup(counts_by_slot_and_host, down_slots, ["slot_ms"], "inner")
        .groupBy("outage")
        .agg(
            *exprs(
                "min(slot_ms) AS start_ms",
                f"max(slot_ms) + {REPORT_INTERVAL_MS} AS end_ms",
                "sum(n_calls) AS n_calls",
                "sum(n_timeouts) AS n_timeouts",
                "count(DISTINCT silenced_host) AS n_hosts",
            )
        )
        .drop("outage")
    )


def load_metrics_report(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    timeout_ms: int = CALL_TIMEOUT_MS,
) -> DataFrame:
    """Write ``load_report``: latency and commit outcome rates over 30s windows sliding every 5s."""
    with scratch_scope():
        calls = load_calls_with_responses(
            spark, data, timeout_ms, "request_type", "transfer_id"
        )
        histogram = load_report.build_latency_histogram(
            materialize(calls.drop("request_uid"))
        )
        return publish(
            load_report.report(histogram), f"{output_folder(spark, output)}/load_report"
        )

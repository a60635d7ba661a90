"""Measure the impact of late requests excluded by the streaming jobs, and backfill them."""

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.requests import HAS_TRANSACTION_ID, IS_READ
from commitloom.functions.sql import exprs
from commitloom.functions.time import CALL_TIMEOUT_MS
from commitloom.operators.gather import gather
from commitloom.operators.lateness import reject_late_commits, with_lateness
from commitloom.operators.validator import decide_by_time, validate_requests
from commitloom.operators.versions import apply_writes, as_balances, opening_versions
from commitloom.runtime import run_concurrently
from commitloom.sources.inputs import TableLocations, load
from commitloom.sources.schemas import SCHEMAS
from commitloom.sources.scratch import materialize, output_folder, scratch_scope
from commitloom.sources.tables import publish, read_table

CANDIDATE_DELAYS_MS = (0, 100, 1_000, 5_000, 20_000, 300_000, 3_600_000)


def lateness_profile(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Count late requests, commits and transactions for each candidate allowed lateness."""
    level_expr = " + ".join(
        f"int(lateness_ms > {delay})" for delay in CANDIDATE_DELAYS_MS
    )
    late_id_expr = f"if(lateness_ms > 0 AND {HAS_TRANSACTION_ID}, transaction_id, NULL)"
    # The level is the number of thresholds exceeded. Count each transaction once, at its max level.
    level_counts = (
        with_lateness(load(spark, data, "requests"))
        .groupBy(*exprs(f"{late_id_expr} AS id", f"{level_expr} AS level"))
        .agg(*exprs("count(*) AS n", "count_if(request_type = 'COMMIT') AS n_commits"))
        .selectExpr(
            "*", "id IS NOT NULL AND level = max(level) OVER (PARTITION BY id) AS worst"
        )
    )
    threshold_aggs = ", ".join(
        f"""struct(
            {delay}L AS delay_ms,
            coalesce(sum(if(level > {level}, n, 0)), 0) AS n_late,
            coalesce(sum(if(level > {level}, n_commits, 0)), 0) AS n_late_commits,
            count_if(level > {level} AND worst) AS n_transactions)"""
        for level, delay in enumerate(CANDIDATE_DELAYS_MS)
    )
    return (
        level_counts.selectExpr(
            "coalesce(sum(n), 1) AS n_requests", f"array({threshold_aggs}) AS settings"
        )
        .selectExpr("n_requests", "inline(settings)")
        .selectExpr("* EXCEPT (n_requests)", "n_late / n_requests AS late_share")
    )


def reconcile_late_commits(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    lateness_ms: int = CALL_TIMEOUT_MS,
) -> DataFrame:
    """Compare streaming commit outcomes with a full replay and write the ``findings`` table.

    A commit is reported if it arrived late (LATE_COMMIT), one of its reads arrived late
    (MISSING_READ), or other late requests changed its outcome (KNOCK_ON).
    """
    is_late = f"lateness_ms > {lateness_ms}"
    with scratch_scope():
        requests = materialize(with_lateness(load(spark, data, "requests")))
        requests_by_commit = gather(requests)
        on_time_verdicts, replay_verdicts = run_concurrently(
            spark,
            lambda: validate_requests(requests.filter(f"NOT {is_late}")).verdicts(),
            lambda: decide_by_time(requests_by_commit).verdicts(),
        )
        commits_with_late_reads = (
            requests_by_commit.filter(
                f"{is_late} AND {IS_READ} AND size(array_compact(read_keys)) > 0"
            )
            .selectExpr("commit_seq AS seq", "true AS lost_a_read")
            .distinct()
        )
        findings = (
            on_time_verdicts.unionByName(reject_late_commits(requests.filter(is_late)))
            .join(
                replay_verdicts.selectExpr("seq", "struct(status, reason) AS replay"),
                "seq",
            )
            .join(commits_with_late_reads, "seq", "left")
            .selectExpr(
                "seq",
                "transaction_id",
                """CASE
                    WHEN reason = 'LATE' THEN 'LATE_COMMIT'
                    WHEN lost_a_read THEN 'MISSING_READ'
                    WHEN status <> replay.status THEN 'KNOCK_ON'
                END AS finding""",
                "status AS stream_status",
                "reason AS stream_reason",
                "replay.status AS replay_status",
                "replay.reason AS replay_reason",
            )
            .filter("finding IS NOT NULL")
        )
        return publish(findings, f"{output_folder(spark, output)}/findings")


def backfill_late_requests(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    lateness_ms: int = CALL_TIMEOUT_MS,
    stream_store: str | None = None,
) -> DataFrame:
    """Backfill the streaming job's balance table to account for the late requests it excluded.

    The table is read from ``stream_store`` if given, otherwise rebuilt from the log. It is published
    as ``balances``, followed by its diff against a full replay as ``corrections`` and the corrected
    table as the next revision of ``balances``. Returns the corrections.
    """
    output = output_folder(spark, output)
    requests = load(spark, data, "requests")
    snapshot = opening_versions(load(spark, data, "balances"))

    def replay_requests(request_log: DataFrame) -> DataFrame:
        return apply_writes(snapshot, validate_requests(request_log).accepted_writes())

    def get_stream_balances() -> DataFrame:
        if stream_store:
            return load(spark, {"balances": stream_store}, "balances")
        on_time_requests = materialize(
            with_lateness(requests).filter(f"lateness_ms <= {lateness_ms}")
        )
        return as_balances(replay_requests(on_time_requests))

    with scratch_scope():
        stream_balances, replay_versions = run_concurrently(
            spark,
            lambda: publish(get_stream_balances(), f"{output}/balances"),
            lambda: replay_requests(requests),
        )
        corrections = publish(
            _diff_balances(opening_versions(stream_balances), replay_versions),
            f"{output}/corrections",
        )
    apply_corrections(corrections, f"{output}/balances")
    return corrections


def apply_corrections(corrections: DataFrame, table_path: str) -> DataFrame:
    """Merge corrections into a balance table and publish it. The merge is idempotent.

    Rows are overwritten unconditionally because the correct stamp may be older than the stored one.
    """
    current_balances = read_table(
        corrections.sparkSession, table_path, SCHEMAS["balances"]
    )
    upserts = corrections.filter("correction <> 'DELETE'").selectExpr(
        "account_key", "new_amount AS amount", "new_stamp AS stamp"
    )
    unchanged_balances = current_balances.join(corrections, "account_key", "left_anti")
    return publish(unchanged_balances.unionByName(as_balances(upserts)), table_path)


def _diff_balances(old_versions: DataFrame, new_versions: DataFrame) -> DataFrame:
    before = old_versions.selectExpr(
        "account_key", "amount AS old_amount", "stamp AS old_stamp"
    )
    after = new_versions.selectExpr(
        "account_key", "amount AS new_amount", "stamp AS new_stamp"
    )
    return (
        before.join(after, "account_key", "full")
        .filter("NOT (old_amount <=> new_amount AND old_stamp <=> new_stamp)")
        .selectExpr(
            "account_key",
            """CASE
                WHEN old_stamp IS NULL THEN 'INSERT'
                WHEN new_stamp IS NULL THEN 'DELETE'
                ELSE 'UPDATE'
            END AS correction""",
            "* EXCEPT (account_key)",
        )
    )

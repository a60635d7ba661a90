"""Commit contention analysis: blocking transactions, hot keys and rejection rates over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitloom.functions.requests import (
    STATUS_ACCEPTED,
    IS_READ,
    STATUS_REJECTED,
    TS_MS,
)
from commitloom.functions.sql import MIN_LONG, exprs
from commitloom.functions.time import (
    REPORT_INTERVAL_MS,
    floor_to,
    per_second,
    report_window_ends,
)
from commitloom.operators.entries import explode_entries
from commitloom.operators.joins import count_events_in_spans, lookup, union_by_name
from commitloom.operators.validator import (
    Decisions,
    validate_requests,
    validate_resolved_requests,
)
from commitloom.sources.inputs import TableLocations, load

# In a raw log, writes up to 1 ms before a read do not conflict with it.
_READ_MS = "(newest_ok + 1)"


def conflict_blockers(spark: SparkSession, data: TableLocations) -> DataFrame:
    """List the conflicting keys of each rejected commit, with the first blocking write per key."""
    return _conflicts(validate_requests(load(spark, data, "requests")))


def key_contention(
    spark: SparkSession, data: TableLocations, top: int = 100
) -> DataFrame:
    """Rank the keys that cause the most rejected commits."""
    decisions = validate_requests(load(spark, data, "requests"))
    accesses = _validated_accesses(decisions).select("account_key", "rejected")
    conflicts = _conflicts(decisions).selectExpr("account_key", "true AS caused")
    rank_order = "n_caused DESC, n_commits DESC, account_key"
    return (
        union_by_name(accesses, conflicts)
        .groupBy("account_key")
        .agg(
            *exprs(
                "count(rejected) AS n_commits",
                "count_if(rejected) AS n_rejected",
                "count(caused) AS n_caused",
            )
        )
        .filter("n_caused > 0")
        .orderBy(F.desc("n_caused"), F.desc("n_commits"), "account_key")
        .limit(top)
        .selectExpr(
            "account_key",
            f"row_number() OVER (ORDER BY {rank_order}) AS place",
            "n_commits",
            "n_rejected",
            "n_caused",
            "n_caused / n_commits AS caused_share",
        )
    )


def transaction_durations(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Report the rejection rate by transaction duration, measured from first read to commit.

    Durations are grouped into power-of-two buckets.
    """
    decisions = validate_requests(load(spark, data, "requests"))
    bucket_expr = "if(duration_ms = 0, 0, shiftleft(1L, length(bin(duration_ms)) - 1))"
    return (
        decisions.accesses.filter("account_key IS NULL AND newest_ok IS NOT NULL")
        .join(decisions.rejections, "seq", "left")
        .selectExpr(
            f"commit_ms - {_READ_MS} AS duration_ms", "reason IS NOT NULL AS rejected"
        )
        .groupBy(*exprs(f"{bucket_expr} AS bucket_ms"))
        .agg(
            *exprs(
                "count(*) AS n_commits",
                "count_if(rejected) AS n_rejected",
                "count_if(rejected) / count(*) AS rejected_share",
                "avg(duration_ms) AS avg_duration_ms",
                "max(duration_ms) AS max_duration_ms",
            )
        )
    )


def replay_outcome_rates(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Replay the log and report sliding-window commit and rejection rates, with counts by reason."""
    verdicts = validate_requests(load(spark, data, "requests")).verdicts()
    slot_expr = f"{floor_to('commit_ms', REPORT_INTERVAL_MS)} AS slot_ms"
    return (
        verdicts.groupBy(*exprs(slot_expr, "status", "reason"))
        .agg(*exprs("count(*) AS n"))
        .selectExpr("*", f"explode({report_window_ends('slot_ms')}) AS window_end_ms")
        .groupBy("window_end_ms")
        .agg(
            *exprs(
                f"{per_second(f'sum(if(status = {STATUS_ACCEPTED}, n, 0))')} AS committed_per_sec",
                f"{per_second(f'sum(if(status = {STATUS_REJECTED}, n, 0))')} AS rejected_per_sec",
                "sum(if(reason = 'NO_READ', n, 0)) AS n_no_read",
                "sum(if(reason = 'STALE_READ', n, 0)) AS n_stale_read",
                "sum(if(reason = 'WRITE_CONFLICT', n, 0)) AS n_write_conflict",
            )
        )
    )


def stale_read_report(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Measure store lag from reads that returned a version already superseded by accepted writes."""
    resolved_requests = load(spark, data, "resolved_requests")
    writes = (
        validate_resolved_requests(resolved_requests)
        .accepted_writes()
        .select("account_key", "stamp", "seq")
    )
    staleness_spans = (
        explode_entries(resolved_requests.filter(IS_READ), "kvs")
        .selectExpr(
            "seq",
            "pos",
            "account_key",
            "coalesce(stamp, 0) AS seen_stamp",
            f"{TS_MS} AS to_ms",
        )
        .selectExpr(
            "*", "least(seen_stamp, to_ms) + 1 AS from_ms", f"{MIN_LONG}L AS to_seq"
        )
    )
    return count_events_in_spans(
        staleness_spans, writes, "account_key", ["seq", "pos"]
    ).selectExpr(
        "seq",
        "pos",
        "account_key",
        "seen_stamp",
        "n_events AS versions_behind",
        "to_ms - first_event.stamp AS stale_for_ms",
    )


def _validated_accesses(decisions: Decisions) -> DataFrame:
    """Return each commit's key accesses with a ``rejected`` flag, excluding NO_READ commits."""
    return (
        lookup(
            decisions.accesses.filter("account_key IS NOT NULL"),
            decisions.rejections,
            ["seq"],
        )
        .filter("NOT reason <=> 'NO_READ'")
        .selectExpr("*", "reason IS NOT NULL AS rejected")
    )


def _conflicts(decisions: Decisions) -> DataFrame:
    # A key's conflict window starts at its first read, or at commit_ms for a write-only key.
    conflict_spans = (
        _validated_accesses(decisions)
        .filter("rejected")
        .selectExpr(
            "account_key",
            "if(newest_ok IS NULL, 'WRITE_CONFLICT', 'STALE_READ') AS conflict_kind",
            f"coalesce({_READ_MS}, commit_ms) AS from_ms",
            "commit_ms AS to_ms",
            "seq AS to_seq",
        )
    )
    writes = decisions.accepted_writes().drop("amount")
    return count_events_in_spans(
        conflict_spans, writes, "account_key", ["to_seq"]
    ).selectExpr(
        "to_seq AS seq",
        "account_key",
        "conflict_kind",
        "n_events AS n_blockers",
        "first_event.seq AS blocker_seq",
        "first_event.transaction_id AS blocker_transaction_id",
        "first_event.stamp AS blocker_ms",
    )

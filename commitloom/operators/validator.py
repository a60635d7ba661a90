"""Optimistic concurrency control with first-committer-wins conflict resolution.

Raw logs record reads by timestamp and resolved logs by version. Both are normalized to one access
table, which holds the range of last-write timestamps that is valid for each commit and key.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from commitloom.functions.requests import (
    STATUS_ACCEPTED,
    IS_READ,
    REFERENCED_KEYS,
    STATUS_REJECTED,
)
from commitloom.functions.sql import exprs
from commitloom.operators.fixpoint import find_rejections
from commitloom.operators.gather import gather, gather_resolved
from commitloom.sources.scratch import materialize


@dataclass(frozen=True)
class Decisions:
    """The result of commit validation.

    ``accesses`` has one row per commit and key read or written. A read is valid if the key's last
    write lies between ``oldest_ok`` and ``newest_ok``. ``newest_ok`` is null for keys that are not
    read, and ``amount`` is null for keys that are not written. Each commit also has a summary row
    with a null key and the minimum ``newest_ok`` of its reads.

    ``rejections`` has the ``seq`` and ``reason`` of each rejected commit that references any key.
    """

    accesses: DataFrame
    rejections: DataFrame

    def verdicts(self) -> DataFrame:
        """Return one row per commit with its status and reason code."""
        reason_expr = "if(newest_ok IS NULL, 'NO_READ', coalesce(reason, 'OK'))"
        return (
            self.accesses.filter("account_key IS NULL")
            .join(self.rejections, "seq", "left")
            .selectExpr(
                "seq",
                "transaction_id",
                "commit_ms",
                f"if({reason_expr} = 'OK', {STATUS_ACCEPTED}, {STATUS_REJECTED}) AS status",
                f"{reason_expr} AS reason",
            )
        )

    def accepted_writes(self) -> DataFrame:
        """Return one row per accepted commit and written key, with the commit time as ``stamp``."""
        return (
            self.accesses.filter("amount IS NOT NULL")
            .join(self.rejections, "seq", "left_anti")
            .selectExpr(
                "seq", "account_key", "transaction_id", "amount", "commit_ms AS stamp"
            )
        )


def validate_requests(requests: DataFrame) -> Decisions:
    """Validate every commit in a raw request log."""
    return decide_by_time(gather(requests))


def validate_resolved_requests(resolved_requests: DataFrame) -> Decisions:
    """Validate every commit in a resolved request log."""
    return decide_by_version(gather_resolved(resolved_requests))


def decide_by_time(
    gathered: DataFrame, last_writes: DataFrame | None = None
) -> Decisions:
    """Validate the commits in gathered raw requests in timestamp order.

    A commit is rejected if it read nothing (NO_READ), if a key it read was written at or after the
    time of that READ (STALE_READ), or if a key it writes was written in the same millisecond
    (WRITE_CONFLICT). ``last_writes`` holds the ``stamp`` of each key written before this log.
    """
    keys = gathered.selectExpr(
        "*", f"posexplode_outer({REFERENCED_KEYS}) AS (index, key)"
    )
    entries = keys.selectExpr(
        "*",
        "bigint(NULL) AS oldest_ok",
        f"if({IS_READ} AND key IS NOT NULL, ts_ms - 1, NULL) AS newest_ok",
        "get(writes, index).amount AS amount",
    )
    accesses = _aggregate_accesses(entries)
    return Decisions(accesses, find_rejections(accesses, "commit_ms", last_writes))


def decide_by_version(
    gathered: DataFrame, last_writes: DataFrame | None = None
) -> Decisions:
    """Validate the commits in gathered resolved requests in arrival order.

    A commit is rejected if no read has a version (NO_READ), if a key's last write differs from
    the version that was read (STALE_READ), or if a key it writes was written at or after the commit
    time (WRITE_CONFLICT). ``last_writes`` holds the ``stamp`` of each key written before this log.
    """
    version_expr = (
        f"if({IS_READ} AND entry.account_key IS NOT NULL, nullif(entry.stamp, 0), NULL)"
    )
    entries = gathered.selectExpr(
        "*", "posexplode_outer(kvs) AS (index, entry)"
    ).selectExpr(
        "*",
        "entry.account_key AS key",
        f"{version_expr} AS oldest_ok",
        f"{version_expr} AS newest_ok",
        "entry.amount",
    )
    accesses = _aggregate_accesses(entries)
    return Decisions(
        accesses, find_rejections(accesses, "seq", last_writes, exact_versions=True)
    )


def _aggregate_accesses(entries: DataFrame) -> DataFrame:
    """Aggregate each commit's entries into per-key rows and a summary row. The last write wins."""
    is_write = f"NOT {IS_READ} AND account_key IS NOT NULL"
    return materialize(
        entries.filter("commit_seq IS NOT NULL")
        .selectExpr("*", "explode(array(key, NULL)) AS account_key")
        .groupBy(
            *exprs("commit_seq AS seq", "transaction_id", "commit_ms", "account_key")
        )
        .agg(
            *exprs(
                "max(oldest_ok) AS oldest_ok",
                "min(newest_ok) AS newest_ok",
                f"max_by(coalesce(amount, 0), index) FILTER (WHERE {is_write}) AS amount",
            )
        )
    )

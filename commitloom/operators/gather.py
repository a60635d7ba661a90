"""Match each COMMIT with the READs of its transaction.

A transaction id may be reused after a COMMIT, so a READ belongs to the next COMMIT with its id.
Transactions are kept as one row per request or per key and are never collected into arrays,
because the number of READs per id is unbounded.
"""

from pyspark.sql import DataFrame

from commitloom.functions.requests import (
    HAS_TRANSACTION_ID,
    IS_COMMIT,
    IS_READ,
    REFERENCED_KEYS,
    TS_MS,
)
from commitloom.functions.sql import exprs
from commitloom.operators.scan import (
    RunningAggregate,
    next_value,
    with_running_aggregates,
)

TIME_ORDER = ("ts_ms", "seq")
ARRIVAL_ORDER = ("seq",)


def _attach_commits(
    requests: DataFrame, order_by: tuple[str, ...], **figures: RunningAggregate
) -> DataFrame:
    with_ts = requests.selectExpr("*", f"{TS_MS} AS ts_ms")
    next_commit = next_value(
        "if(request_type = 'COMMIT', struct(seq, ts_ms), NULL)", inclusive=True
    )
    return (
        with_running_aggregates(
            with_ts,
            ["transaction_id"],
            order_by,
            distinct=True,
            closing=next_commit,
            **figures,
        )
        .selectExpr("*", "closing.seq AS commit_seq", "closing.ts_ms AS commit_ms")
        .drop("closing")
    )


def gather(requests: DataFrame, **figures: RunningAggregate) -> DataFrame:
    """Deduplicate the READs and COMMITs of a raw log and match each to its COMMIT in time order.

    Adds ``ts_ms`` and the ``commit_seq`` and ``commit_ms`` of the COMMIT that closes the request's
    transaction. A COMMIT matches itself, and a READ in an open transaction gets nulls. READs
    without a transaction id can never be committed and are dropped. ``figures`` are additional
    running aggregates per transaction id.
    """
    filtered = requests.filter(f"{IS_COMMIT} OR {IS_READ} AND {HAS_TRANSACTION_ID}")
    return _attach_commits(filtered, TIME_ORDER, **figures)


def gather_resolved(resolved: DataFrame) -> DataFrame:
    """Match resolved requests to their COMMITs like ``gather``, but in arrival order."""
    return _attach_commits(
        resolved.filter("request_type IN ('READ', 'COMMIT')"), ARRIVAL_ORDER
    )


def summarize_reads(reads: DataFrame, *group_cols: str) -> DataFrame:
    """Return the READ count, distinct key count, and first and last read time per group."""
    return (
        reads.selectExpr(
            *group_cols,
            f"{TS_MS} AS read_ms",
            "posexplode_outer(read_keys) AS (index, key)",
        )
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "count_if(coalesce(index, 0) = 0) AS n_reads",
                "count(DISTINCT key) AS n_keys",
                "min(read_ms) AS first_read_ms",
                "max(read_ms) AS last_read_ms",
            )
        )
    )


def summarize_transactions(gathered: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per gathered COMMIT with the sizes of its read set and write set.

    ``extra_cols`` are passed through to the output and must be constant within a transaction.
    """
    group_cols = ["commit_seq", "transaction_id", *extra_cols, "commit_ms"]
    return (
        gathered.filter("commit_seq IS NOT NULL")
        .selectExpr(
            *group_cols,
            "ts_ms",
            f"{IS_READ} AS is_read",
            f"posexplode_outer({REFERENCED_KEYS}) AS (index, account_key)",
        )
        .groupBy(*group_cols, "account_key")
        .agg(
            *exprs(
                "count_if(is_read AND coalesce(index, 0) = 0) AS n_reads",
                "min(if(is_read, ts_ms, NULL)) AS read_ms",
                "bool_or(is_read AND account_key IS NOT NULL) AS read",
                "bool_or(NOT is_read AND account_key IS NOT NULL) AS written",
            )
        )
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "sum(n_reads) AS n_reads",
                "min(read_ms) AS first_read_ms",
                "count_if(read) AS n_read_keys",
                "count_if(written) AS n_write_keys",
                "count_if(written AND NOT read) AS n_unread_writes",
            )
        )
        .withColumnRenamed("commit_seq", "seq")
    )

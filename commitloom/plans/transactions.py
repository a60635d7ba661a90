"""Transaction-level analysis: request grouping, abandoned transactions and peak concurrency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitloom.functions.requests import HAS_TRANSACTION_ID, IS_COMMIT, IS_READ, TS_MS
from commitloom.functions.sql import exprs
from commitloom.functions.time import CLEANUP_INTERVAL_MS, MINUTE_MS, floor_to
from commitloom.operators.entries import explode_entries
from commitloom.operators.gather import gather, summarize_reads, summarize_transactions
from commitloom.operators.joins import lookup
from commitloom.operators.scan import running_sum
from commitloom.sources.inputs import TableLocations, load
from commitloom.sources.scratch import output_folder
from commitloom.sources.tables import cluster_for_write, publish


def gather_transactions(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Group each commit with its reads and return the size of each transaction.

    Writes the requests to ``transactions``, clustered by ``commit_seq`` and sorted within each
    transaction. ``commit_no`` distinguishes transactions that reuse the same ID.
    """
    requests = load(spark, data, "requests").filter(HAS_TRANSACTION_ID)
    transaction_requests = (
        gather(requests, n_commits=running_sum(f"int({IS_COMMIT})"))
        .filter("commit_seq IS NOT NULL")
        .selectExpr("* EXCEPT (n_commits)", f"n_commits + int({IS_READ}) AS commit_no")
    )
    clustered = cluster_for_write(transaction_requests, "commit_seq", "ts_ms", "seq")
    published = publish(clustered, f"{output_folder(spark, output)}/transactions")
    return summarize_transactions(published, "commit_no")


def transaction_access_sets(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Return each transaction ID's read and write sets, flagging keys read at multiple versions."""
    resolved = load(spark, data, "resolved_requests").filter(
        "request_type IN ('READ', 'COMMIT')"
    )
    read_stamp_expr = f"if({IS_READ}, coalesce(stamp, 0), NULL)"
    return (
        explode_entries(resolved, "kvs")
        .groupBy("transaction_id", "account_key", "seq", "request_type")
        .agg(
            *exprs(
                f"min({read_stamp_expr}) AS least_seen",
                f"max({read_stamp_expr}) AS greatest_seen",
            )
        )
        .groupBy("transaction_id", "account_key")
        .agg(
            *exprs(
                f"count_if({IS_READ}) AS n_reads",
                f"count_if(NOT {IS_READ}) AS n_writes",
                "min(least_seen) AS min_stamp",
                "max(greatest_seen) AS max_stamp",
            )
        )
        .selectExpr("*", "NOT min_stamp <=> max_stamp AS version_changed")
    )


def abandoned_transactions(
    spark: SparkSession, data: TableLocations, cleanup_ms: int = CLEANUP_INTERVAL_MS
) -> DataFrame:
    """Find transactions with reads but no later commit, flagging any past the cleanup interval."""
    requests = load(spark, data, "requests").selectExpr("*", f"{TS_MS} AS ts_ms")
    requests_with_id = requests.filter(HAS_TRANSACTION_ID)
    last_commits = (
        requests_with_id.filter(IS_COMMIT)
        .groupBy("transaction_id")
        .agg(*exprs("max(struct(ts_ms, seq)) AS last_commit"))
    )
    pending_reads = (
        lookup(requests_with_id.filter(IS_READ), last_commits, ["transaction_id"])
        .filter("last_commit IS NULL OR last_commit < struct(ts_ms, seq)")
        .dropDuplicates(["seq"])
    )
    log_end_ms = requests.agg(F.max("ts_ms")).scalar()
    return summarize_reads(pending_reads, "transaction_id").withColumn(
        "expired", F.col("first_read_ms") + cleanup_ms < log_end_ms
    )


def open_transaction_peaks(
    spark: SparkSession, data: TableLocations, cleanup_ms: int = CLEANUP_INTERVAL_MS
) -> DataFrame:
    """Compute peak concurrent open transactions per minute, for sizing the service's state.

    A transaction ID is open from its first READ until its next COMMIT or the cleanup timeout.
    """
    requests_with_id = load(spark, data, "requests").filter(HAS_TRANSACTION_ID)
    start_times = (
        requests_with_id.filter(IS_READ)
        .groupBy("transaction_id")
        .agg(*exprs(f"min({TS_MS}) AS opened_ms"))
    )
    commits = requests_with_id.filter(IS_COMMIT).selectExpr(
        "transaction_id", f"{TS_MS} AS closed_ms"
    )
    intervals = (
        lookup(commits, start_times, ["transaction_id"], "inner")
        .filter("closed_ms >= opened_ms")
        .unionByName(
            start_times.selectExpr("*", f"opened_ms + {cleanup_ms} AS closed_ms")
        )
        .groupBy("transaction_id", "opened_ms")
        .agg(*exprs("min(closed_ms) AS closed_ms"))
    )
    # Both windows stay small: the first has at most 60,000 rows per partition (one per
    # millisecond), and the second has one row per minute.
    minute_stats = (
        intervals.selectExpr("stack(2, opened_ms, 1, closed_ms, -1) AS (at_ms, change)")
        .groupBy("at_ms")
        .agg(*exprs("sum(change) AS net", "count_if(change > 0) AS n_opened"))
        .selectExpr("*", f"{floor_to('at_ms', MINUTE_MS)} AS minute_ms")
        .selectExpr(
            "*", "sum(net) OVER (PARTITION BY minute_ms ORDER BY at_ms) AS rise"
        )
        .groupBy("minute_ms")
        .agg(
            *exprs(
                "sum(n_opened) AS n_opened",
                "sum(net) AS net",
                "greatest(max(rise), if(min(at_ms) > minute_ms, 0, NULL)) AS top_rise",
            )
        )
        .selectExpr("*", "sum(net) OVER (ORDER BY minute_ms) AS open_at_end")
    )
    return minute_stats.filter("n_opened > 0").selectExpr(
        "minute_ms",
        "n_opened",
        "open_at_end - net + top_rise AS peak_open",
        "open_at_end",
    )

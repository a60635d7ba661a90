"""Reconcile the outcomes and balances of a recorded run against the requested transfers."""

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.amounts import TOLERANCE, to_money
from commitloom.functions.requests import HAS_TRANSACTION_ID
from commitloom.functions.sql import exprs
from commitloom.functions.time import CALL_TIMEOUT_MS
from commitloom.functions.transfers import TRANSFER_ERROR
from commitloom.functions.versions import HAS_VALID_STAMP
from commitloom.operators.correlation import WAS_COMMITTED
from commitloom.operators.joins import lookup, union_by_name
from commitloom.operators.ledger import postings, split_valid_transfers
from commitloom.operators.scan import deduplicate_by_key
from commitloom.operators.versions import union_store_records
from commitloom.plans.callers import load_calls_with_responses
from commitloom.sources.inputs import TableLocations, load


def transfer_fates(
    spark: SparkSession, data: TableLocations, timeout_ms: int = CALL_TIMEOUT_MS
) -> DataFrame:
    """Classify the outcome of each transfer from client responses and store writes.

    ``fate`` is the first match of: DOUBLED (applied more than once); SETTLED or UNCONFIRMED (applied
    once, with or without a confirmation before the timeout); LOST (confirmed but not applied);
    GIVEN_UP (attempted without success); SKIPPED (invalid and never attempted); else NEVER_RUN.
    """
    call_counts = (
        load_calls_with_responses(
            spark, data, timeout_ms, "request_type", "transfer_id"
        )
        .groupBy("transfer_id")
        .agg(*exprs("count(*) AS n_calls", f"count_if({WAS_COMMITTED}) AS n_confirmed"))
    )
    applied_counts = (
        _applied_transactions(spark, data)
        .groupBy("transfer_id")
        .agg(*exprs("count(*) AS n_applied"))
    )
    count_cols = ["n_calls", "n_confirmed", "n_applied"]
    return (
        load(spark, data, "transfers")
        .join(call_counts, "transfer_id", "left")
        .join(applied_counts, "transfer_id", "left")
        .fillna(0, count_cols)
        .selectExpr(
            "transfer_id",
            f"""CASE
                WHEN n_applied > 1 THEN 'DOUBLED'
                WHEN n_applied = 1 THEN if(n_confirmed > 0, 'SETTLED', 'UNCONFIRMED')
                WHEN n_confirmed > 0 THEN 'LOST'
                WHEN n_calls > 0 THEN 'GIVEN_UP'
                WHEN {TRANSFER_ERROR} IS NOT NULL THEN 'SKIPPED'
                ELSE 'NEVER_RUN'
            END AS fate""",
            *count_cols,
        )
    )


def double_applied_transfers(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Find transfers applied more than once because the client missed a confirmation and retried."""
    duplicates = (
        _applied_transactions(spark, data)
        .groupBy("transfer_id")
        .agg(
            *exprs(
                "count(*) AS n_applied",
                "min(first_stamp) AS first_stamp",
                "max(last_stamp) AS last_stamp",
            )
        )
        .filter("n_applied > 1")
    )
    return duplicates.join(load(spark, data, "transfers"), "transfer_id").selectExpr(
        "transfer_id",
        "source_key",
        "target_key",
        "n_applied",
        "amount * (n_applied - 1) AS excess_amount",
        "first_stamp",
        "last_stamp",
    )


def unexplained_balances(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Find accounts whose final balance differs from the opening balance plus applied transfers.

    The total can be correct while individual accounts are not. A transfer is counted each time it
    was applied, so any remaining difference is due to lost updates, lost writes or manual edits.
    """
    balances = load(spark, data, "balances")
    writes = load(spark, data, "store_writes")
    valid_transfers, _ = split_valid_transfers(load(spark, data, "transfers"))
    applied_postings = postings(
        lookup(
            _applied_transactions(spark, data),
            valid_transfers,
            ["transfer_id"],
            "inner",
        )
    )
    records = union_store_records(balances, writes.filter(HAS_VALID_STAMP)).drop(
        "transaction_id"
    )
    latest_records = deduplicate_by_key(
        records, ["account_key"], prefer=["~stamp", "write_id"]
    )
    return (
        union_by_name(
            balances.selectExpr("account_key", f"{to_money('amount')} AS expected"),
            applied_postings.selectExpr("account_key", "delta AS expected"),
            latest_records.selectExpr("account_key", f"{to_money('amount')} AS stored"),
        )
        .groupBy("account_key")
        .agg(
            *exprs(
                "coalesce(sum(expected), 0) AS expected",
                "coalesce(sum(stored), 0) AS stored",
            )
        )
        .selectExpr("*", "stored - expected AS difference")
        .filter(f"abs(difference) > {TOLERANCE}")
    )


def _applied_transactions(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Return one row per applied (transfer, transaction) pair, with its first and last stamps."""
    stored_transactions = (
        load(spark, data, "store_writes")
        .filter(f"{HAS_VALID_STAMP} AND {HAS_TRANSACTION_ID}")
        .groupBy("transaction_id")
        .agg(*exprs("min(stamp) AS first_stamp", "max(stamp) AS last_stamp"))
    )
    commit_attempts = (
        load(spark, data, "client_calls")
        .filter("request_type = 'COMMIT'")
        .select("transfer_id", "transaction_id")
        .distinct()
    )
    return lookup(commit_attempts, stored_transactions, ["transaction_id"], "inner")

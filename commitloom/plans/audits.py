"""Audit a recorded run for balance conservation, commit durability and transaction isolation."""

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.amounts import TOLERANCE, to_money, is_valid_amount
from commitloom.functions.requests import (
    STATUS_ACCEPTED,
    HAS_TRANSACTION_ID,
    STATUS_REJECTED,
)
from commitloom.functions.sql import exprs
from commitloom.functions.time import MINUTE_MS, floor_to
from commitloom.functions.versions import HAS_VALID_STAMP
from commitloom.operators.dependencies import (
    explode_read_amounts,
    compute_taint_times,
    find_cyclic_transactions,
)
from commitloom.operators.joins import lookup, with_shuffle_hint, union_by_name
from commitloom.operators.scan import previous_value
from commitloom.operators.versions import build_version_history
from commitloom.sources.inputs import TableLocations, load
from commitloom.sources.scratch import materialize


def audit_balances(spark: SparkSession, locations: TableLocations) -> DataFrame:
    """Scan the entire store and report its exact total amount and row counts."""
    return load(spark, locations, "balances").selectExpr(
        f"coalesce(sum({to_money('amount')}), 0) AS total_amount",
        "count(*) AS n_rows",
        "count_if(amount IS NULL) AS n_null",
        f"count_if(NOT {is_valid_amount('amount')}) AS n_unusable",
    )


def store_total_timeline(spark: SparkSession, locations: TableLocations) -> DataFrame:
    """Compute the running total of all balances by minute, to show when the total drifted."""
    changes_by_minute = (
        _balance_changes(spark, locations)
        .groupBy(*exprs(f"{floor_to('stamp', MINUTE_MS)} AS minute_ms"))
        .agg(
            *exprs(
                "count(*) AS n_versions",
                "sum(change) AS net_change",
                "count(write_id) AS n_fed",
            )
        )
    )
    # The unpartitioned window processes only one row per minute, regardless of store size.
    totals = changes_by_minute.selectExpr(
        "*", "sum(net_change) OVER (ORDER BY minute_ms) AS store_total"
    )
    return totals.filter("n_fed > 0").drop("n_fed")


def unbalanced_transactions(
    spark: SparkSession, locations: TableLocations
) -> DataFrame:
    """Find stored transactions whose balance changes do not sum to zero, to debug a failed audit."""
    return (
        _balance_changes(spark, locations)
        .filter(HAS_TRANSACTION_ID)
        .groupBy("transaction_id")
        .agg(
            *exprs(
                "sum(change) AS net_change",
                "count(*) AS n_versions",
                "min(stamp) AS first_stamp",
            )
        )
        .filter(f"abs(net_change) > {TOLERANCE}")
    )


def audit_commit_durability(
    spark: SparkSession, locations: TableLocations
) -> DataFrame:
    """Check that acknowledged commits are fully persisted and no other transactions are stored."""
    commit_responses = (
        load(spark, locations, "responses")
        .filter(f"status IN ({STATUS_ACCEPTED}, {STATUS_REJECTED})")
        .selectExpr(
            "transaction_id",
            "status",
            f"explode_outer(if(status = {STATUS_ACCEPTED}, kvs.account_key, NULL)) AS account_key",
        )
    )
    stored_writes = load(spark, locations, "store_writes").select(
        "transaction_id", "account_key"
    )
    return (
        union_by_name(commit_responses, stored_writes)
        .filter(HAS_TRANSACTION_ID)
        .groupBy("transaction_id", "account_key")
        .agg(
            *exprs(
                f"bool_or(status <=> {STATUS_ACCEPTED}) AS accepted",
                f"bool_or(status <=> {STATUS_REJECTED}) AS rejected",
                "bool_or(status IS NULL) AS stored",
            )
        )
        .selectExpr("*", "accepted AND account_key IS NOT NULL AS expected")
        .groupBy("transaction_id")
        .agg(
            *exprs(
                "bool_or(accepted) AS accepted",
                "bool_or(rejected) AS rejected",
                "count_if(expected) AS n_expected",
                "count_if(stored) AS n_stored",
                "count_if(expected AND NOT stored) AS n_missing",
            )
        )
        .selectExpr(
            "transaction_id",
            """CASE
                WHEN n_missing > 0 THEN if(n_missing = n_expected, 'LOST', 'PARTIAL')
                WHEN NOT accepted AND n_stored > 0
                    THEN if(rejected, 'REJECTED_BUT_STORED', 'UNACKNOWLEDGED')
            END AS finding""",
            "n_expected",
            "n_stored",
            "n_missing",
        )
        .filter("finding IS NOT NULL")
    )


def audit_lost_updates(spark: SparkSession, locations: TableLocations) -> DataFrame:
    """Find stored writes that overwrote an amount different from the one their transaction read."""
    versions = build_version_history(
        load(spark, locations, "balances"),
        load(spark, locations, "store_writes"),
        replaced=previous_value("struct(amount, stamp, transaction_id)"),
    )
    first_reads = (
        explode_read_amounts(load(spark, locations, "responses"))
        .groupBy("transaction_id", "account_key")
        .agg(*exprs("min_by(amount, struct(response_id, pos)) AS read_amount"))
    )
    return (
        lookup(versions, first_reads, ["transaction_id", "account_key"], "inner")
        .selectExpr(
            "account_key",
            "stamp",
            "transaction_id",
            "read_amount",
            "coalesce(replaced.amount, 0) AS replaced_amount",
            "replaced.stamp AS replaced_stamp",
            "replaced.transaction_id AS replaced_by",
        )
        .filter("greatest(abs(read_amount), abs(replaced_amount)) < double('inf')")
        .filter(f"abs(read_amount - replaced_amount) > {TOLERANCE}")
    )


def serialization_cycles(spark: SparkSession, locations: TableLocations) -> DataFrame:
    """Check serializability by finding groups of stored transactions with cyclic dependencies.

    These groups have no equivalent serial order. Each is identified by its minimum transaction id.
    """
    cyclic_transactions = materialize(
        find_cyclic_transactions(
            load(spark, locations, "balances"),
            load(spark, locations, "store_writes"),
            load(spark, locations, "responses"),
        )
    )
    components = cyclic_transactions.groupBy("component").agg(
        *exprs("min(transaction_id) AS group_id", "count(*) AS group_size")
    )
    return lookup(
        with_shuffle_hint(cyclic_transactions), components, ["component"], "inner"
    ).drop("component")


def trace_tainted_accounts(spark: SparkSession, locations: TableLocations) -> DataFrame:
    """Trace how manual edits made outside any transaction propagate through later commits."""
    writes = materialize(
        load(spark, locations, "store_writes")
        .filter(HAS_VALID_STAMP)
        .selectExpr(
            "account_key", "stamp", "nullif(transaction_id, '') AS transaction_id"
        )
        .distinct()
    )
    return (
        lookup(writes, compute_taint_times(writes), ["account_key"], "inner")
        .groupBy("account_key", "tainted_ms")
        .agg(
            *exprs(
                "bool_or(transaction_id IS NULL AND stamp = tainted_ms) AS by_hand",
                "count_if(transaction_id IS NOT NULL AND stamp > tainted_ms) AS n_later_commits",
            )
        )
    )


def _balance_changes(spark: SparkSession, locations: TableLocations) -> DataFrame:
    """Return every stored version with its exact ``change`` from the account's previous balance."""
    versions = build_version_history(
        load(spark, locations, "balances"),
        load(spark, locations, "store_writes"),
        before=previous_value("amount"),
    )
    return versions.selectExpr(
        "*", f"{to_money('amount')} - {to_money('before')} AS change"
    )

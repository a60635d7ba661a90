"""Balance store maintenance: upserts, data quality checks, version history and restores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitloom.functions.sql import exprs
from commitloom.functions.time import CLEANUP_INTERVAL_MS
from commitloom.functions.versions import HAS_VALID_STAMP, STORED_AMOUNT, STORED_STAMP
from commitloom.operators.joins import lookup, union_by_name
from commitloom.operators.scan import next_value, previous_value, running_sum
from commitloom.operators.versions import (
    as_balances,
    opening_versions,
    find_invalid_writes,
    union_store_records,
    build_version_history,
    with_stored_stamp,
)
from commitloom.runtime import run_concurrently
from commitloom.sources.inputs import TableLocations, load
from commitloom.sources.scratch import materialize, output_folder
from commitloom.sources.tables import publish

# 2025-03-10 00:00 UTC.
DEFAULT_RESTORE_POINT_MS = 1_741_564_800_000

# Sorts the record to keep first: latest stamp, with ties broken by the earliest stored record.
_PRECEDENCE_COLUMNS = "~stamp AS age, write_id"


def upsert_store_writes(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Upsert the write feed into the balance table, keeping the latest version of each key.

    Publishes ``balances``, leaving rows unchanged unless a write supersedes them, and sends writes
    without a positive stamp to ``quarantine``. Returns the upsert outcome for each key.
    """
    output = output_folder(spark, output)
    balances = load(spark, data, "balances")
    writes = load(spark, data, "store_writes")
    valid_writes = writes.filter(HAS_VALID_STAMP).withColumn(
        "amount", F.expr(STORED_AMOUNT)
    )
    records = union_by_name(
        balances.selectExpr("*", f"{STORED_STAMP} AS stamp"),
        as_balances(valid_writes, "stamp", "write_id"),
    )
    merged = materialize(
        records.groupBy("account_key")
        .agg(
            *exprs(
                f"min(struct({_PRECEDENCE_COLUMNS}, stamp, amount, write_time_us)) AS winner",
                "bool_or(write_id IS NULL) AS was_stored",
            )
        )
        .select("account_key", "winner.*", "was_stored")
    )
    run_concurrently(
        spark,
        lambda: publish(merged.select(balances.columns), f"{output}/balances"),
        lambda: publish(find_invalid_writes(writes), f"{output}/quarantine"),
    )
    return merged.selectExpr(
        "account_key",
        f"{STORED_AMOUNT} AS amount",
        "stamp",
        "write_id",
        """CASE
            WHEN write_id IS NULL THEN 'KEPT' WHEN was_stored THEN 'UPDATED' ELSE 'INSERTED'
        END AS outcome""",
    )


def check_monotone_versions(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Find writes that fail the version check: stamps must be positive and strictly increasing."""
    stored_versions = opening_versions(load(spark, data, "balances"))
    writes = load(spark, data, "store_writes").select(
        "write_id", "account_key", "stamp"
    )
    violation_expr = f"""CASE
        WHEN NOT {HAS_VALID_STAMP} THEN 'NOT_POSITIVE'
        WHEN stamp = stored_stamp THEN 'SAME_STAMP'
        WHEN stamp < stored_stamp THEN 'OLDER'
    END"""
    checked = with_stored_stamp(writes, stored_versions).selectExpr(
        "*", f"{violation_expr} AS violation"
    )
    return checked.filter("violation IS NOT NULL")


def check_unique_keys(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Find duplicate versions and classify them as harmless replays or conflicting amounts."""
    records = union_store_records(
        load(spark, data, "balances"), load(spark, data, "store_writes")
    )
    duplicates = (
        records.select("account_key", "stamp", "write_id", "amount")
        .distinct()
        .groupBy("account_key", "stamp")
        .agg(
            *exprs(
                "count(*) AS n_records",
                "count(DISTINCT amount) AS n_amounts",
                "min(write_id) AS first_write_id",
            )
        )
        .filter("n_records > 1")
    )
    latest_stamps = records.groupBy("account_key").agg(
        F.max("stamp").alias("newest_stamp")
    )
    return lookup(duplicates, latest_stamps, ["account_key"], "inner").selectExpr(
        *duplicates.columns,
        "if(n_amounts > 1, 'CONFLICT', 'REPLAY') AS finding",
        "stamp = newest_stamp AS is_current",
    )


def balance_history(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Write ``history``: every version of each account's balance with its validity interval."""
    history = build_version_history(
        load(spark, data, "balances"),
        load(spark, data, "store_writes"),
        version_no=running_sum("1"),
        previous_amount=previous_value("amount"),
        next_stamp=next_value("stamp"),
    ).select(
        "account_key",
        "stamp",
        "version_no",
        "amount",
        "next_stamp",
        "previous_amount",
        "transaction_id",
    )
    return publish(history, f"{output_folder(spark, output)}/history")


def restore_balances_asof(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    restore_point_ms: int = DEFAULT_RESTORE_POINT_MS,
) -> DataFrame:
    """Write ``restored_balances``, a snapshot of the store just before the restore point.

    Returns each restored version and the number of later versions rolled back.
    """
    versions = build_version_history(
        load(spark, data, "balances"), load(spark, data, "store_writes")
    )
    eligible_stamp_expr = f"if(stamp < {restore_point_ms}, stamp, NULL)"
    restored = materialize(
        versions.groupBy("account_key")
        .agg(
            *exprs(
                f"max_by(amount, {eligible_stamp_expr}) AS amount",
                f"max({eligible_stamp_expr}) AS stamp",
                f"count_if(stamp >= {restore_point_ms}) AS n_undone",
            )
        )
        .filter("stamp IS NOT NULL")
    )
    publish(as_balances(restored), f"{output_folder(spark, output)}/restored_balances")
    return restored


def compact_store_versions(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    cleanup_ms: int = CLEANUP_INTERVAL_MS,
) -> DataFrame:
    """Write ``versions``, compacted to those still visible to reads within the cleanup interval.

    Retains every version in the interval, plus the latest earlier one as each key's base version.
    """
    balances = load(spark, data, "balances")
    writes = load(spark, data, "store_writes")
    records = union_store_records(balances, writes.filter(HAS_VALID_STAMP))
    cutoff_ms = (records.agg(F.max("stamp")).first()[0] or 0) - cleanup_ms
    compacted = (
        build_version_history(balances, writes)
        .groupBy(
            *exprs(
                "account_key", f"if(stamp >= {cutoff_ms}, stamp, NULL) AS recent_stamp"
            )
        )
        .agg(
            *exprs(
                "max(stamp) AS stamp",
                "max_by(amount, stamp) AS amount",
                "count(*) AS n_versions",
            )
        )
        .selectExpr(
            "account_key",
            "stamp",
            "amount",
            "recent_stamp IS NULL AS is_base",
            "n_versions - 1 AS n_dropped",
        )
    )
    return publish(compacted, f"{output_folder(spark, output)}/versions")

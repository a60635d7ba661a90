"""The versioned store: opening balances plus timestamped writes, with last-write-wins semantics."""

from pyspark.sql import DataFrame

from commitloom.functions.sql import exprs
from commitloom.functions.versions import (
    HAS_VALID_STAMP,
    LAST_WRITE_WINS_AGGS,
    STORED_AMOUNT,
    STORED_STAMP,
    WRITE_TIME_US,
)
from commitloom.operators.joins import union_by_name
from commitloom.operators.scan import (
    RunningAggregate,
    deduplicate_by_key,
    max_before,
    with_running_aggregates,
)


def opening_versions(balances: DataFrame) -> DataFrame:
    """Return the initial ``amount`` and ``stamp`` visible to reads for each account."""
    return balances.selectExpr(
        "account_key", f"{STORED_AMOUNT} AS amount", f"{STORED_STAMP} AS stamp"
    )


def as_balances(versions: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert versions (one per account) to the balance table schema, followed by ``extra_cols``."""
    return versions.selectExpr(
        "account_key", "amount", f"{WRITE_TIME_US} AS write_time_us", *extra_cols
    )


def apply_writes(store: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert timestamped writes and return each account's latest version and write count."""
    records = union_by_name(
        store.selectExpr(
            "account_key", "amount", "stamp", "0 AS n_writes", "0 AS step"
        ),
        writes.selectExpr(
            "account_key", "amount", "stamp", "1 AS n_writes", "1 AS step"
        ),
    )
    return records.groupBy("account_key").agg(*exprs(*LAST_WRITE_WINS_AGGS))


def require_unique_keys(balances: DataFrame) -> None:
    """Raise ``ValueError`` on duplicate account keys, which would make point reads ambiguous."""
    duplicate = balances.groupBy("account_key").count().filter("count > 1").first()
    if duplicate:
        raise ValueError(
            f"The store holds the key {duplicate.account_key!r} more than once."
        )


def find_invalid_writes(writes: DataFrame) -> DataFrame:
    """Return writes with an invalid timestamp, deduplicated by ``write_id``, with a reason code."""
    invalid_writes = writes.filter(f"NOT {HAS_VALID_STAMP}").dropDuplicates(
        ["write_id"]
    )
    return invalid_writes.selectExpr("*", "'STAMP_NOT_POSITIVE' AS reason")


def union_store_records(balances: DataFrame, writes: DataFrame) -> DataFrame:
    """Union balance rows and writes, keeping duplicates. Balance rows have a null ``write_id``."""
    write_records = writes.selectExpr(
        "account_key",
        f"{STORED_AMOUNT} AS amount",
        "stamp",
        "write_id",
        "transaction_id",
    )
    return union_by_name(write_records, opening_versions(balances))


def build_version_history(
    balances: DataFrame, writes: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Return each account's full version history, with optional running ``aggregates``.

    Records are deduplicated by key and timestamp, keeping the first one stored: the balance row
    if present, otherwise the write with the lowest id.
    """
    records = union_store_records(balances, writes.filter(HAS_VALID_STAMP))
    if not aggregates:
        return deduplicate_by_key(
            records, ["account_key", "stamp"], prefer=["write_id"]
        )
    return with_running_aggregates(
        records,
        ["account_key"],
        ["stamp"],
        distinct=True,
        prefer=["write_id"],
        **aggregates,
    )


def with_stored_stamp(writes: DataFrame, stored_versions: DataFrame) -> DataFrame:
    """Deduplicate writes and add ``stored_stamp``, the key's timestamp when each write arrives.

    This is the maximum of the key's timestamps in ``stored_versions`` and in earlier valid writes.
    """
    records = union_by_name(
        writes.selectExpr("*", "1 AS phase"),
        stored_versions.selectExpr(
            "account_key", "stamp", "0 AS phase", "0L AS write_id"
        ),
    )
    annotated_records = with_running_aggregates(
        records,
        ["account_key"],
        ["phase", "write_id"],
        distinct=True,
        stored_stamp=max_before(f"if(phase = 0 OR {HAS_VALID_STAMP}, stamp, NULL)"),
    )
    return annotated_records.filter("phase = 1").drop("phase")

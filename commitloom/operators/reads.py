"""Resolve READs against a store snapshot or against previously accepted writes."""

from pyspark.sql import DataFrame

from commitloom.functions.requests import IS_READ, TS_MS
from commitloom.functions.sql import MIN_LONG
from commitloom.operators.entries import explode_entries
from commitloom.operators.joins import lookup, union_by_name
from commitloom.operators.scan import previous_value, with_running_aggregates


def explode_read_keys(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode READs to one row per key: ``seq``, ``pos``, ``account_key`` and ``read_ms``."""
    reads = requests.filter(IS_READ).selectExpr(
        "seq", f"{TS_MS} AS read_ms", *extra_cols, "read_keys"
    )
    return explode_entries(reads, "read_keys")


def read_snapshot(reads: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add each key's stored ``amount`` and ``stamp``, or 0 and null if the key is missing."""
    joined = lookup(
        reads, snapshot.select("account_key", "amount", "stamp"), ["account_key"]
    )
    return joined.selectExpr(*reads.columns, "coalesce(amount, 0) AS amount", "stamp")


def read_as_of(
    reads: DataFrame, versions: DataFrame, rank: str, since: str = "stamp"
) -> DataFrame:
    """Deduplicate reads and as-of join the latest ``version`` strictly before ``read_ms``.

    ``version`` is a struct of the version's columns, or null if there is none. ``since`` is a
    version's effective time. Ties on key and time go to the lowest ``rank``, nulls first. Reads
    and versions are unioned into one timeline per key, which avoids a pairwise join.
    """
    timeline = union_by_name(
        reads.selectExpr("*", "0 AS phase"),
        versions.selectExpr(
            "account_key",
            "struct(* EXCEPT (account_key)) AS stored",
            f"{since} AS read_ms",
            f"if({rank} IS NULL, 2, 1) AS phase",
            f"coalesce(~{rank}, 0) AS seq",
            "0 AS pos",
        ),
    )
    order_by = ["read_ms", "phase", "seq", "pos"]
    versioned = with_running_aggregates(
        timeline,
        ["account_key"],
        order_by,
        distinct=True,
        version=previous_value("stored"),
    )
    return versioned.filter("phase = 0").select(*reads.columns, "version")


def read_replayed(
    requests: DataFrame, accepted_writes: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """Resolve each read to the last accepted write before it, falling back to the opening balance.

    Opening balances are treated as preceding the whole log, regardless of their timestamps.
    """
    versions = union_by_name(
        accepted_writes.selectExpr(
            "account_key", "amount", "stamp", "seq", "stamp AS since_ms"
        ),
        opening_balances.selectExpr(
            "account_key", "amount", "stamp", f"{MIN_LONG}L AS since_ms"
        ),
    )
    return read_as_of(
        explode_read_keys(requests), versions, rank="seq", since="since_ms"
    ).selectExpr(
        "seq",
        "pos",
        "account_key",
        "read_ms",
        "coalesce(version.amount, 0) AS amount",
        "version.stamp",
        "version.seq AS writer_seq",
    )

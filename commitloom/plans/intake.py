"""Request intake: normalization, routing and read lookups."""

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.requests import (
    MISSING_STAMP,
    ASSIGNED_TRANSACTION_ID,
    NORMALIZED_TYPE,
    DESTINATION,
    HAS_TRANSACTION_ID,
    IS_COMMIT,
    IS_LOOKUP,
    REQUEST_ERROR,
    ROUTE,
    TS_MS,
    EXPECTS_RESPONSE,
    enumerate_entries,
    enumerate_write_entries,
)
from commitloom.functions.versions import HAS_VALID_STAMP
from commitloom.operators.entries import attach_entries, flatten_entries
from commitloom.operators.joins import union_by_name
from commitloom.operators.reads import read_as_of, explode_read_keys, read_snapshot
from commitloom.operators.versions import opening_versions, union_store_records
from commitloom.runtime import run_concurrently
from commitloom.sources.inputs import TableLocations, load
from commitloom.sources.scratch import output_folder
from commitloom.sources.tables import publish


def normalize_requests(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Normalize raw requests to the internal schema, one row per key.

    Each request is assigned a transaction ID, a normalized type and a destination. Payloads that
    do not match the request type are ignored.
    """
    read_entries_expr = enumerate_entries(
        "read_keys", "entry AS account_key", "0D AS amount"
    )
    requests = load(spark, data, "requests").dropDuplicates(["seq"])
    normalized = requests.selectExpr(
        "seq",
        f"{ASSIGNED_TRANSACTION_ID} AS transaction_id",
        f"{HAS_TRANSACTION_ID} IS NOT TRUE AS id_generated",
        f"{NORMALIZED_TYPE} AS request_type",
        f"{TS_MS} AS ts_ms",
        f"{DESTINATION} AS destination",
        f"""CASE request_type
            WHEN 'READ' THEN {read_entries_expr} WHEN 'COMMIT' THEN {enumerate_write_entries()}
        END AS entries""",
    )
    return flatten_entries(normalized)


def route_requests(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Split the request log into the ``lookup``, ``direct`` and ``quarantine`` tables.

    Requests with a read payload need a lookup; the others go directly to the validator. Those whose
    type is unknown or does not match their route are quarantined. Returns each request's route.
    """
    output = output_folder(spark, output)
    requests = load(spark, data, "requests")
    malformed = requests.selectExpr("*", f"{REQUEST_ERROR} AS problem").filter(
        "problem IS NOT NULL"
    )

    def publish_branch(branch: DataFrame, table_name: str) -> DataFrame:
        return publish(branch.dropDuplicates(["seq"]), f"{output}/{table_name}")

    branches = run_concurrently(
        spark,
        lambda: publish_branch(requests.filter(IS_LOOKUP), "lookup"),
        lambda: publish_branch(requests.filter(IS_COMMIT), "direct"),
        lambda: publish_branch(malformed, "quarantine"),
    )
    return union_by_name(*branches).selectExpr(
        "seq",
        f"{ROUTE} AS route",
        "problem",
        f"problem IS NULL AND {EXPECTS_RESPONSE} IS TRUE AS gets_response",
    )


def lookup_reads(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Look up the amount and version for each logged read in the balance table snapshot."""
    requests = load(spark, data, "requests").filter(IS_LOOKUP).dropDuplicates(["seq"])
    snapshot = opening_versions(load(spark, data, "balances"))
    return read_snapshot(
        explode_read_keys(requests, "transaction_id"), snapshot
    ).selectExpr(
        "seq",
        "pos",
        "transaction_id",
        "account_key",
        "stamp IS NOT NULL AS in_store",
        "amount",
        "stamp",
    )


def lookup_reads_asof(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Look up the store version for each logged read as of the read's timestamp."""
    writes = load(spark, data, "store_writes").filter(HAS_VALID_STAMP)
    records = union_store_records(load(spark, data, "balances"), writes).drop(
        "transaction_id"
    )
    reads = explode_read_keys(load(spark, data, "requests"))
    return read_as_of(reads, records, rank="write_id").selectExpr(
        "seq",
        "pos",
        "account_key",
        "read_ms",
        "coalesce(version.amount, 0) AS amount",
        "version.stamp",
    )


def merge_resolved_requests(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Union resolved reads and direct requests into ``resolved_requests``, the validator's input.

    The union does not deduplicate, so a request delivered twice appears twice. Returns the
    flattened entries of the published table.
    """
    requests = load(spark, data, "requests")
    snapshot = opening_versions(load(spark, data, "balances"))
    header_cols = ("seq", "ts", "transaction_id", "request_uid", "request_type")

    reads = requests.filter(IS_LOOKUP)
    resolved_entries = read_snapshot(
        explode_read_keys(reads.dropDuplicates(["seq"])), snapshot
    ).selectExpr(
        "seq",
        "pos",
        "account_key",
        "amount",
        f"coalesce(stamp, {MISSING_STAMP}L) AS stamp",
    )
    direct_requests = requests.filter("read_keys IS NULL").selectExpr(
        *header_cols,
        f"if({IS_COMMIT}, {enumerate_write_entries('0L AS stamp')}, array()) AS entries",
    )
    merged = attach_entries(
        reads.select(*header_cols), resolved_entries, copies=True
    ).unionByName(direct_requests)
    published = publish(
        merged.toDF(*header_cols, "kvs"),
        f"{output_folder(spark, output)}/resolved_requests",
    )
    return flatten_entries(
        published.selectExpr("seq", "transaction_id", "request_type", "kvs AS entries")
    )

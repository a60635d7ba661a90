"""Build the service's responses, one record per answered request."""

from pyspark.sql import DataFrame

from commitloom.functions.requests import (
    ASSIGNED_TRANSACTION_ID,
    DESTINATION,
    IS_COMMIT,
    IS_LOOKUP,
    STATUS_READ_OK,
    EXPECTS_RESPONSE,
    enumerate_write_entries,
)
from commitloom.operators.entries import attach_entries
from commitloom.operators.reads import read_replayed
from commitloom.sources.tables import cluster_for_write

RESPONSE_SCHEMA = """
    seq BIGINT, destination STRING, response_host STRING, response_port INT, request_uid STRING,
    transaction_id STRING, status INT,
    entries ARRAY<STRUCT<pos: INT, account_key: STRING, amount: DOUBLE>>
"""

NEEDS_READ_RESPONSE = f"({IS_LOOKUP} AND {EXPECTS_RESPONSE})"

_ENVELOPE_COLUMNS = (
    "seq",
    f"{DESTINATION} AS destination",
    "response_host",
    "response_port",
    "request_uid",
    f"{ASSIGNED_TRANSACTION_ID} AS transaction_id",
)


def build_read_responses(reads: DataFrame, amounts: DataFrame) -> DataFrame:
    """Build READ responses with the resolved ``amount`` for each entry."""
    envelopes = reads.dropDuplicates(["seq"]).selectExpr(
        *_ENVELOPE_COLUMNS, f"{STATUS_READ_OK} AS status"
    )
    return attach_entries(
        envelopes, amounts.select("seq", "pos", "account_key", "amount")
    )


def build_commit_responses(requests: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Build COMMIT responses with their ``status``. Writes are echoed even when rejected."""
    return (
        requests.filter(f"{IS_COMMIT} AND {EXPECTS_RESPONSE}")
        .dropDuplicates(["seq"])
        .join(verdicts.select("seq", "status"), "seq")
        .selectExpr(
            *_ENVELOPE_COLUMNS, "status", f"{enumerate_write_entries()} AS entries"
        )
    )


def build_replay_responses(
    requests: DataFrame,
    verdicts: DataFrame,
    accepted_writes: DataFrame,
    opening_balances: DataFrame,
) -> DataFrame:
    """Build all responses for a validated log.

    Requests without a token still take effect but get no response.
    """
    reads = requests.filter(NEEDS_READ_RESPONSE)
    read_responses = build_read_responses(
        reads, read_replayed(reads, accepted_writes, opening_balances)
    )
    return read_responses.unionByName(build_commit_responses(requests, verdicts))


def cluster_by_destination(responses: DataFrame) -> DataFrame:
    """Cluster responses by caller host and port for writing, in log order within each caller."""
    return cluster_for_write(responses, "destination", "seq")

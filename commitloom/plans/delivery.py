"""Delivery quality checks for the request log: missing and duplicate requests."""

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.requests import TS_MS, EXPECTS_RESPONSE
from commitloom.functions.sql import exprs
from commitloom.operators.scan import max_before, with_running_aggregates
from commitloom.sources.inputs import TableLocations, load


def client_sequence_gaps(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Detect missing requests from gaps in each client's zero-based ``uid`` sequence."""
    client_keys = ["response_host", "response_port"]
    sequenced_requests = load(spark, data, "requests").filter(
        "response_host <> '' AND response_port IS NOT NULL AND uid >= 0"
    )
    return (
        with_running_aggregates(
            sequenced_requests,
            client_keys,
            ["uid"],
            distinct=True,
            prefer=["seq"],
            last_uid=max_before("uid"),
        )
        .selectExpr("*", "coalesce(last_uid + 1, 0) AS first_missing")
        .filter("first_missing < uid")
        .selectExpr(
            *client_keys,
            "first_missing",
            "uid - 1 AS last_missing",
            "uid - first_missing AS n_missing",
            "seq AS next_seq",
        )
    )


def repeated_requests(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Classify duplicate requests as REDELIVERED by the log, RESENT by the client, or BOTH."""
    return (
        load(spark, data, "requests")
        .filter(EXPECTS_RESPONSE)
        .groupBy(*exprs("request_uid", "seq", "request_type", f"{TS_MS} AS ts_ms"))
        .agg(*exprs("count(*) AS n_copies"))
        .groupBy("request_uid")
        .agg(
            *exprs(
                "sum(n_copies) AS n_rows",
                "count(*) AS n_sends",
                "min(seq) AS first_seq",
                "max(ts_ms) - min(ts_ms) AS span_ms",
                """CASE
                    WHEN count(*) = 1 THEN 'REDELIVERED'
                    WHEN count(*) = sum(n_copies) THEN 'RESENT'
                    ELSE 'BOTH'
                END AS finding""",
                "count_if(request_type = 'COMMIT') > 1 AS commit_resent",
            )
        )
        .filter("n_rows > 1")
    )

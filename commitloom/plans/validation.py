"""Validate the commits in a request log and derive the accepted writes."""

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.sql import exprs
from commitloom.functions.versions import WRITE_TIME_US
from commitloom.operators.validator import validate_requests, validate_resolved_requests
from commitloom.sources.inputs import TableLocations, load
from commitloom.sources.scratch import output_folder
from commitloom.sources.tables import publish


def commit_verdicts(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Accept (200) or reject (412) each commit in the raw request log, with a reason.

    Commits are validated in timestamp order using first-committer-wins: a commit is rejected if
    it has no reads, or if an accepted commit has written one of its keys since it read them.
    """
    return validate_requests(load(spark, data, "requests")).verdicts()


def versioned_verdicts(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Validate commits in arrival order, using the versions recorded by their reads.

    Detects stale reads from a lagging store and out-of-order commits that follow a newer write.
    """
    return validate_resolved_requests(load(spark, data, "resolved_requests")).verdicts()


def committed_writes(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Write ``versions``: the versioned per-key writes that accepted commits send to the store."""
    writes = validate_requests(load(spark, data, "requests")).accepted_writes()
    versions = writes.selectExpr("*", f"{WRITE_TIME_US} AS write_time_us")
    return publish(versions, f"{output_folder(spark, output)}/versions")


def last_writes(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Rebuild the validator's ``last_writes`` state: the latest accepted write for each key."""
    writes = validate_resolved_requests(
        load(spark, data, "resolved_requests")
    ).accepted_writes()
    state = writes.groupBy("account_key").agg(
        *exprs(
            "max(stamp) AS last_write_ms",
            "max_by(seq, stamp) AS seq",
            "max_by(transaction_id, stamp) AS transaction_id",
            "count(*) AS n_writes",
        )
    )
    return publish(state, f"{output_folder(spark, output)}/last_writes")

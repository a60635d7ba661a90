"""Request lateness, measured against the latest event time seen so far in the log."""

from pyspark.sql import DataFrame

from commitloom.functions.requests import IS_COMMIT, STATUS_REJECTED, TS_MS
from commitloom.operators.scan import max_before, with_running_aggregates


def with_lateness(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``lateness_ms``, the lag behind the maximum preceding timestamp.

    Unlike a Spark watermark, which advances between batches, this depends only on the log, so the
    same requests are late regardless of batch boundaries.
    """
    with_clock = with_running_aggregates(
        requests, [], ["seq"], distinct=True, clock_ms=max_before(TS_MS)
    )
    return with_clock.selectExpr(
        *requests.columns, f"greatest(clock_ms - {TS_MS}, 0) AS lateness_ms"
    )


def reject_late_commits(late_requests: DataFrame) -> DataFrame:
    """Return a rejected verdict for each COMMIT that arrived too late to be validated in order."""
    return late_requests.filter(IS_COMMIT).selectExpr(
        "seq",
        "transaction_id",
        f"{TS_MS} AS commit_ms",
        f"{STATUS_REJECTED} AS status",
        "'LATE' AS reason",
    )

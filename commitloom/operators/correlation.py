"""Correlate client calls with their responses."""

from pyspark.sql import DataFrame

from commitloom.functions.requests import STATUS_ACCEPTED, STATUS_REJECTED
from commitloom.functions.time import CALL_TIMEOUT_MS
from commitloom.operators.joins import union_by_name
from commitloom.operators.scan import next_value, with_running_aggregates

SENT_MS = "unix_millis(sent_at)"
ANSWERED_MS = "unix_millis(timestamp_micros(unix_micros(sent_at) + latency_us))"
WAS_COMMITTED = f"(request_type = 'COMMIT' AND status = {STATUS_ACCEPTED})"
WAS_REJECTED = f"(request_type = 'COMMIT' AND status = {STATUS_REJECTED})"

CALL_COLUMNS = ("call_id", "request_uid", "sent_at")


def match_calls_to_responses(
    calls: DataFrame,
    responses: DataFrame,
    *extra_cols: str,
    timeout_ms: int = CALL_TIMEOUT_MS,
) -> DataFrame:
    """Match each call to the earliest response with the same ``request_uid`` within the timeout.

    Returns one row per call with ``call_id``, ``request_uid``, ``sent_at``, the call's
    ``extra_cols``, ``timed_out`` and the response's ``response_id``, ``status`` and ``latency_us``.
    This is a forward as-of join, so a heavily reused ``request_uid`` causes no join explosion.
    """
    call_cols = (*CALL_COLUMNS, *extra_cols)
    timeline = union_by_name(
        calls.selectExpr(
            *call_cols, "unix_micros(sent_at) AS at_us", "0 AS phase", "call_id AS id"
        ),
        responses.filter("request_uid IS NOT NULL").selectExpr(
            "request_uid",
            "status",
            "unix_micros(received_at) AS at_us",
            "1 AS phase",
            "response_id AS id",
        ),
    )
    return (
        with_running_aggregates(
            timeline,
            ["request_uid"],
            ["at_us", "phase", "id"],
            distinct=True,
            next=next_value("if(phase = 1, struct(id, status, at_us), NULL)"),
        )
        .filter("phase = 0")
        .selectExpr(
            "*", f"if(next.at_us - at_us <= {timeout_ms * 1000}, next, NULL) AS answer"
        )
        .selectExpr(
            *call_cols,
            "answer IS NULL AS timed_out",
            "answer.id AS response_id",
            "answer.status",
            "answer.at_us - at_us AS latency_us",
        )
    )

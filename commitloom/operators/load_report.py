"""The load report: throughput and transfer latency over sliding windows.

Answered calls are pre-aggregated into a histogram of counts by reporting interval, ``kind`` and
latency in whole milliseconds. The histogram is additive and much smaller than the input, so only
its rows are replicated across sliding windows and a stream can correct it with negative counts.
"""

from pyspark.sql import DataFrame

from commitloom.functions.sql import exprs
from commitloom.functions.time import (
    REPORT_INTERVAL_MS,
    floor_to,
    per_second,
    report_window_ends,
)
from commitloom.operators.correlation import (
    ANSWERED_MS,
    SENT_MS,
    WAS_COMMITTED,
    WAS_REJECTED,
)

LATENCY_HISTOGRAM_KEY = ("slot_ms", "kind", "latency_ms")
LATENCY_HISTOGRAM_SCHEMA = "slot_ms BIGINT, kind STRING, latency_ms BIGINT, n BIGINT"
REPORT_SCHEMA = """
    window_end_ms BIGINT, committed_per_sec DOUBLE, rejected_per_sec DOUBLE, n_completed BIGINT,
    latency_avg DOUBLE, latency_stddev DOUBLE,
    latency_p50 DOUBLE, latency_p99 DOUBLE, latency_p999 DOUBLE
"""
QUANTILES = {"p50": 0.5, "p99": 0.99, "p999": 0.999}


def build_latency_histogram(answered_calls: DataFrame) -> DataFrame:
    """Count verdicts (COMMITTED, REJECTED) and successful transfers (COMPLETED).

    A transfer's latency is measured from its first call to its first acceptance, including retries.
    """
    verdicts = answered_calls.filter(f"{WAS_COMMITTED} OR {WAS_REJECTED}").selectExpr(
        f"{ANSWERED_MS} AS at_ms",
        f"if({WAS_COMMITTED}, 'COMMITTED', 'REJECTED') AS kind",
        "0L AS latency_ms",
    )
    completions = (
        answered_calls.filter("transfer_id IS NOT NULL")
        .groupBy("transfer_id")
        .agg(
            *exprs(
                f"min({SENT_MS}) AS started_ms",
                f"min(if({WAS_COMMITTED}, {ANSWERED_MS}, NULL)) AS at_ms",
            )
        )
        .filter("at_ms IS NOT NULL")
        .selectExpr("at_ms", "'COMPLETED' AS kind", "at_ms - started_ms AS latency_ms")
    )
    return (
        verdicts.unionByName(completions)
        .groupBy(
            *exprs(
                f"{floor_to('at_ms', REPORT_INTERVAL_MS)} AS slot_ms",
                "kind",
                "latency_ms",
            )
        )
        .agg(*exprs("count(*) AS n"))
    )


def report(histogram: DataFrame) -> DataFrame:
    """Return one row per sliding window, with exact quantiles computed from its latency histogram.

    A window's histogram has one row per distinct latency, regardless of the number of transfers.
    """
    window_histogram = (
        histogram.selectExpr(
            "*", f"explode({report_window_ends('slot_ms')}) AS window_end_ms"
        )
        .groupBy("window_end_ms", "latency_ms")
        .agg(
            *exprs(
                "sum(if(kind = 'COMMITTED', n, 0)) AS n_committed",
                "sum(if(kind = 'REJECTED', n, 0)) AS n_rejected",
                "sum(if(kind = 'COMPLETED', n, 0)) AS n",
            )
        )
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY window_end_ms ORDER BY latency_ms) AS top_rank",
            "sum(n) OVER (PARTITION BY window_end_ms) AS total",
            "sum(n * double(latency_ms)) OVER (PARTITION BY window_end_ms) AS total_ms",
        )
        .selectExpr("*", "total_ms / greatest(total, 1) AS mean")
    )
    return window_histogram.groupBy("window_end_ms").agg(
        *exprs(
            f"{per_second('sum(n_committed)')} AS committed_per_sec",
            f"{per_second('sum(n_rejected)')} AS rejected_per_sec",
            "sum(n) AS n_completed",
            "max(mean) AS latency_avg",
            "sqrt(sum(n * pow(latency_ms - mean, 2)) / greatest(sum(n) - 1, 1)) AS latency_stddev",
            *(
                f"{_quantile_sql(quantile)} AS latency_{name}"
                for name, quantile in QUANTILES.items()
            ),
        )
    )


def _quantile_sql(quantile: float) -> str:
    """Build SQL that linearly interpolates the latency at rank ``quantile * (total + 1)``."""
    rank = f"least(greatest({quantile}D * (total + 1), 1), total)"
    lower = f"min(if(n > 0 AND top_rank >= floor({rank}), latency_ms, NULL))"
    upper = f"min(if(n > 0 AND top_rank >= ceil({rank}), latency_ms, NULL))"
    return f"coalesce({lower} + max({rank} % 1) * ({upper} - {lower}), 0)"

"""Approximate capacity metrics from mergeable sketches, for logs too large to aggregate exactly."""

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.requests import (
    HAS_TRANSACTION_ID,
    IS_READ,
    REFERENCED_KEYS,
    TS_MS,
)
from commitloom.functions.sql import exprs
from commitloom.functions.time import (
    CALL_TIMEOUT_MS,
    HOUR_MS,
    QUARTER_HOUR_MS,
    floor_to,
)
from commitloom.functions.versions import HAS_VALID_STAMP
from commitloom.operators.correlation import SENT_MS
from commitloom.operators.load_report import QUANTILES
from commitloom.plans.callers import load_calls_with_responses
from commitloom.sources.inputs import TableLocations, load

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_active_keys(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Estimate distinct keys and transactions per 15 minutes, plus cumulative distinct keys."""
    sketches = (
        load(spark, data, "requests")
        .selectExpr("*", f"explode_outer({REFERENCED_KEYS}) AS key")
        .groupBy(*exprs(f"{floor_to(TS_MS, QUARTER_HOUR_MS)} AS slot_ms"))
        .agg(
            *exprs(
                f"{_hll_sketch_sql('key', f'key IS NOT NULL AND {IS_READ}')} AS read",
                f"{_hll_sketch_sql('key', f'key IS NOT NULL AND NOT {IS_READ}')} AS written",
                f"{_hll_sketch_sql('transaction_id', HAS_TRANSACTION_ID)} AS transactions",
            )
        )
    )
    # The unpartitioned window processes only one row per 15 minutes, regardless of log size.
    cumulative_sketch_expr = (
        "hll_union_agg(hll_union(read, written)) OVER (ORDER BY slot_ms)"
    )
    return sketches.selectExpr(
        "slot_ms",
        "hll_sketch_estimate(read) AS read_keys_approx",
        "hll_sketch_estimate(written) AS written_keys_approx",
        "hll_sketch_estimate(transactions) AS transactions_approx",
        f"hll_sketch_estimate({cumulative_sketch_expr}) AS keys_so_far_approx",
    )


def approx_call_latency(
    spark: SparkSession, data: TableLocations, timeout_ms: int = CALL_TIMEOUT_MS
) -> DataFrame:
    """Estimate hourly median and tail latency for reads and commits."""
    calls_by_hour = (
        load_calls_with_responses(spark, data, timeout_ms, "request_type")
        .filter("NOT timed_out")
        .groupBy(*exprs(f"{floor_to(SENT_MS, HOUR_MS)} AS hour_ms", "request_type"))
    )
    exact_aggs = ("count(*) AS n_answered", "max(latency_us) AS max_us")
    return calls_by_hour.agg(
        *exprs(*exact_aggs, *_approx_quantile_exprs("latency_us", "us"))
    )


def approx_store_lag(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Estimate the lag between accepting a write and applying it to the store, per 15 minutes.

    Every read of a key is stale until its pending write is applied. Replayed writes are ignored.
    """
    lags_by_slot = (
        load(spark, data, "store_writes")
        .filter(HAS_VALID_STAMP)
        .groupBy("account_key", "stamp")
        .agg(*exprs("unix_millis(min(applied_at)) - stamp AS lag_ms"))
        .groupBy(*exprs(f"{floor_to('stamp', QUARTER_HOUR_MS)} AS slot_ms"))
    )
    exact_aggs = ("count(*) AS n_versions", "max(lag_ms) AS max_lag_ms")
    return lags_by_slot.agg(
        *exprs(*exact_aggs, *_approx_quantile_exprs("lag_ms", "ms"))
    )


def _hll_sketch_sql(column: str, condition: str) -> str:
    # Values are hashed first because the sketch would skip the empty string, which is a valid key.
    return f"hll_sketch_agg(if({condition}, xxhash64({column}), NULL), {SKETCH_BITS})"


def _approx_quantile_exprs(column: str, unit: str) -> list[str]:
    probabilities = ", ".join(map(str, QUANTILES.values()))
    quantiles_expr = (
        f"percentile_approx({column}, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    return [
        f"double({quantiles_expr}[{index}]) AS {name}_{unit}"
        for index, name in enumerate(QUANTILES)
    ]

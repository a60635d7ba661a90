"""Predict call latency as a baseline for alerts and tighter timeouts.

Latency is modelled as the product of three effects: request type, calling host, and minute of the
hour (a proxy for recurring load). The effects are fitted to log latency with Tukey's median
polish, which is robust to the long tail of slow responses. The model is a table with one row per
effect and may grow with the number of hosts.
"""

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.sql import exprs
from commitloom.functions.time import CALL_TIMEOUT_MS, HOUR_MS, MINUTE_MS
from commitloom.models.holdout import DEFAULT_CUTOFF_MS, report_metrics
from commitloom.operators.correlation import (
    ANSWERED_MS,
    SENT_MS,
    match_calls_to_responses,
)
from commitloom.operators.joins import lookup, union_by_name
from commitloom.sources.inputs import TableLocations, load
from commitloom.sources.scratch import materialize, output_folder, scratch_scope
from commitloom.sources.tables import publish

FACTORS = {
    "request_type": "request_type",
    "host": "coalesce(response_host, '')",
    "minute": f"string(pmod({SENT_MS}, {HOUR_MS}) div {MINUTE_MS})",
}
# Quantize log latency to this step so that an exact median only counts a few distinct values.
LOG_STEP = 0.01
# Request type sets the baseline. Other effects are shrunk by this pseudo-count of zero-effect calls.
PRIOR_CALLS = 3


def predict_call_latency(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    cutoff_ms: int = DEFAULT_CUTOFF_MS,
    timeout_ms: int = CALL_TIMEOUT_MS,
) -> DataFrame:
    """Train on responses received before the cutoff and predict the latency of later calls.

    Publishes ``model``, ``predictions`` and ``metrics``, which compares the median absolute error
    with a baseline that predicts the median latency per request type.
    """
    output = output_folder(spark, output)
    logs = load(spark, data, "client_calls"), load(spark, data, "responses")
    with scratch_scope():
        calls = materialize(
            match_calls_to_responses(
                *logs, "request_type", "response_host", timeout_ms=timeout_ms
            )
        )
        training = calls.filter(f"{ANSWERED_MS} < {cutoff_ms}")
        model = publish(train_latency_model(training), f"{output}/model")
        scored = score_latency(
            calls.filter(f"{SENT_MS} >= {cutoff_ms}"), model, timeout_ms
        )

        medians = training.groupBy("request_type").agg(
            *exprs("percentile_approx(latency_us, 0.5) AS baseline_us")
        )
        metrics = lookup(scored, medians, ["request_type"]).selectExpr(
            "count(latency_us) AS n_answered",
            "percentile_approx(abs(latency_us - predicted_us), 0.5) AS median_error_us",
            "percentile_approx(abs(latency_us - baseline_us), 0.5) AS baseline_median_error_us",
        )
        report_metrics(metrics, output)
        return publish(
            scored.select("call_id", "predicted_us"), f"{output}/predictions"
        )


def train_latency_model(training: DataFrame) -> DataFrame:
    """Fit one ``effect`` per ``factor`` and ``level`` to the residuals of the preceding factors."""
    residuals = training.selectExpr(
        "*", f"round(ln(1 + latency_us) / {LOG_STEP}) AS residual"
    )
    fitted_effects = []
    for factor, level_sql in FACTORS.items():
        weight = (
            "1"
            if factor == "request_type"
            else f"count(*) / (count(*) + {PRIOR_CALLS})"
        )
        effects = materialize(
            residuals.groupBy(
                *exprs(f"'{factor}' AS factor", f"{level_sql} AS level")
            ).agg(*exprs(f"round(median(residual) * {weight}) AS effect"))
        )
        fitted_effects.append(effects)
        residuals = _with_factor_effect(residuals, effects, factor).selectExpr(
            *training.columns, "residual - effect AS residual"
        )
    return union_by_name(*fitted_effects)


def score_latency(
    calls: DataFrame, model: DataFrame, timeout_ms: int = CALL_TIMEOUT_MS
) -> DataFrame:
    """Add ``predicted_us`` to calls. Factor levels not seen in training have zero effect."""
    scored = calls.selectExpr("*", "0D AS total")
    for factor in FACTORS:
        scored = _with_factor_effect(scored, model, factor).selectExpr(
            *calls.columns, "total + effect AS total"
        )
    prediction_sql = (
        f"least(greatest(expm1(total * {LOG_STEP}), 0), {timeout_ms * 1000})"
    )
    return scored.selectExpr(*calls.columns, f"{prediction_sql} AS predicted_us")


def _with_factor_effect(calls: DataFrame, model: DataFrame, factor: str) -> DataFrame:
    effects = model.filter(f"factor = '{factor}'").select("level", "effect")
    with_level = calls.selectExpr("*", f"{FACTORS[factor]} AS level")
    return lookup(with_level, effects, ["level"]).fillna(0, ["effect"])

"""Predict a commit's rejection probability at send time so that callers can back off.

A commit is rejected when another commit writes its keys between its READ and its COMMIT. The
features therefore describe the latest competing commits on the transfer's two accounts, using only
data available at call time. The model is a logistic regression, stored as a table of weights.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.requests import STATUS_ACCEPTED, STATUS_REJECTED
from commitloom.functions.sql import exprs
from commitloom.functions.time import CALL_TIMEOUT_MS
from commitloom.models.holdout import DEFAULT_CUTOFF_MS, report_metrics
from commitloom.operators.correlation import (
    ANSWERED_MS,
    SENT_MS,
    match_calls_to_responses,
)
from commitloom.operators.joins import lookup, union_by_name
from commitloom.operators.scan import max_before, running_sum, with_running_aggregates
from commitloom.runtime import run_concurrently
from commitloom.sources.inputs import TableLocations, load
from commitloom.sources.scratch import materialize, output_folder, scratch_scope
from commitloom.sources.tables import publish


def _proximity_score(gap_us: str) -> str:
    """Build SQL that scores a time gap on a log scale, from 12 (< 1 ms) to 0 (>= 2 s or null)."""
    return f"if({gap_us} < 2e6, 12 - ceil(log2(1 + greatest({gap_us}, 0) div 1000)), 0)"


# Features are low-cardinality integers, so any log aggregates to a small table of counts.
FEATURES = {
    "overtaken": "coalesce(int(rival_us >= read_us), 0)",
    "rival_near_commit": _proximity_score("sent_us - rival_us"),
    "rival_near_read": _proximity_score("read_us - rival_us"),
    "read_near_commit": _proximity_score("sent_us - read_us"),
    "earlier_attempts": "least(coalesce(attempt, 1), 4) - 1",
}
INTERCEPT = "intercept"
REGULARIZATION = 0.01
SCORE_DECIMALS = 6


def predict_commit_rejection(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    cutoff_ms: int = DEFAULT_CUTOFF_MS,
    timeout_ms: int = CALL_TIMEOUT_MS,
) -> DataFrame:
    """Train on commit outcomes before the cutoff and score the rejection risk of later commits.

    Publishes ``model``, ``scores`` and ``metrics``, which reports the area under the ROC curve.
    """
    output = output_folder(spark, output)
    calls = load(spark, data, "client_calls")
    responses = load(spark, data, "responses")
    with scratch_scope():
        features, labels = run_concurrently(
            spark,
            lambda: materialize(
                build_commit_features(calls, load(spark, data, "transfers"))
            ),
            lambda: materialize(_build_labels(calls, responses, timeout_ms)),
        )
        training = features.join(labels.filter(f"answered_ms < {cutoff_ms}"), "call_id")
        model = publish(train_rejection_model(training), f"{output}/model")
        scored = score_rejection(features.filter(f"sent_ms >= {cutoff_ms}"), model)
        scores = publish(scored, f"{output}/scores")
        report_metrics(_area_under_roc(scores.join(labels, "call_id")), output)
    return scores


def build_commit_features(calls: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return one row per COMMIT call with ``call_id``, ``sent_ms`` and features as of send time."""
    sent_calls = calls.selectExpr(
        "call_id",
        "transfer_id",
        "request_type",
        "sent_at",
        "unix_micros(sent_at) AS sent_us",
    )
    order_by = ["sent_us", "call_id"]
    is_commit = "request_type = 'COMMIT'"
    attempts = with_running_aggregates(
        sent_calls.filter("transfer_id IS NOT NULL"),
        ["transfer_id"],
        order_by,
        distinct=True,
        read_us=max_before("if(request_type = 'READ', sent_us, NULL)"),
        attempt=running_sum(f"int({is_commit})"),
    )
    keys_sql = "if(requested_at <= sent_at, array_distinct(array(source_key, target_key)), NULL)"
    commit_keys = materialize(
        lookup(attempts.filter(is_commit), transfers, ["transfer_id"]).selectExpr(
            *order_by, "read_us", "attempt", f"explode_outer({keys_sql}) AS account_key"
        )
    )
    previous_commit_us = max_before("if(account_key IS NULL, NULL, sent_us)")
    contention = (
        with_running_aggregates(
            commit_keys, ["account_key"], order_by, rival_us=previous_commit_us
        )
        .groupBy("call_id", "read_us", "attempt")
        .agg(*exprs("max(rival_us) AS rival_us"))
    )
    commits = (
        sent_calls.filter(is_commit).distinct().join(contention, "call_id", "left")
    )
    feature_exprs = (f"{sql} AS {name}" for name, sql in FEATURES.items())
    return commits.selectExpr("call_id", f"{SENT_MS} AS sent_ms", *feature_exprs)


def train_rejection_model(training: DataFrame) -> DataFrame:
    """Fit one ``weight`` per ``feature`` from commit features and the 0/1 ``rejected`` label."""
    spark = training.sparkSession
    # Add one all-zero example per class to keep the fit finite if either or both classes are absent.
    prior = spark.range(2).selectExpr(
        *(f"0 AS {name}" for name in FEATURES), "id AS rejected"
    )
    counts = union_by_name(training, prior).groupBy(*FEATURES, "rejected").count()
    # There are at most a few thousand rows. Sort them in one partition for deterministic weights.
    ordered = materialize(
        counts.repartition(1).sortWithinPartitions(*FEATURES, "rejected")
    )
    examples = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(ordered)
    estimator = LogisticRegression(
        labelCol="rejected", weightCol="count", regParam=REGULARIZATION
    )
    model = estimator.fit(examples)
    weights = [
        (INTERCEPT, model.intercept),
        *zip(FEATURES, model.coefficients.toArray().tolist()),
    ]
    return spark.createDataFrame(weights, "feature STRING, weight DOUBLE").coalesce(1)


def score_rejection(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return the rejection probability ``p_rejected`` per ``call_id`` using a stored model."""
    weights = dict(model.collect())
    terms = " + ".join(f"{weights[name]}D * {name}" for name in FEATURES)
    probability = f"1 / (1 + exp(-({weights[INTERCEPT]}D + {terms})))"
    return features.selectExpr(
        "call_id", f"round({probability}, {SCORE_DECIMALS}) AS p_rejected"
    )


def _build_labels(calls: DataFrame, responses: DataFrame, timeout_ms: int) -> DataFrame:
    matched_calls = match_calls_to_responses(
        calls.filter("request_type = 'COMMIT'"), responses, timeout_ms=timeout_ms
    )
    return matched_calls.filter(
        f"status IN ({STATUS_ACCEPTED}, {STATUS_REJECTED})"
    ).selectExpr(
        "call_id",
        f"{ANSWERED_MS} AS answered_ms",
        f"int(status = {STATUS_REJECTED}) AS rejected",
    )


def _area_under_roc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC, the probability that a rejected commit scores higher than an accepted one.

    There are few distinct scores, so aggregating by score keeps the unpartitioned window small.
    """
    return (
        scored.groupBy("p_rejected")
        .agg(*exprs("sum(rejected) AS positives", "sum(1 - rejected) AS negatives"))
        .selectExpr(
            "*",
            "sum(negatives) OVER (ORDER BY p_rejected) - negatives / 2 AS outscored",
        )
        .selectExpr(
            "sum(positives) AS n_rejected",
            "sum(negatives) AS n_accepted",
            "sum(positives * outscored) / nullif(double(n_rejected) * n_accepted, 0) AS roc_area",
        )
    )

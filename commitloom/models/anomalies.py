"""Detect callers with high rates of abandoned or long-held transactions, resends or blind writes.

Each behavior is measured as a rate: occurrences per opportunity. A baseline rate is estimated from
all callers, and a caller's score measures how unlikely its rate is under that baseline, in standard
deviations. A few occurrences from a low-volume caller score low; many from a busy one score high.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitloom.functions.requests import IS_READ, EXPECTS_RESPONSE
from commitloom.functions.sql import exprs
from commitloom.operators.gather import gather, summarize_transactions
from commitloom.operators.joins import union_by_name
from commitloom.sources.inputs import TableLocations, load
from commitloom.sources.scratch import materialize, output_folder, scratch_scope
from commitloom.sources.tables import publish

BEHAVIORS = ("abandon", "resend", "long_hold", "blind_write")
CALLER_COLUMNS = ("response_host", "response_port")
FIRST_UNREAD_WRITES = "min_by(n_unread_writes, struct(ts_ms, seq))"

# A transaction is a long hold if it stays open longer than this quantile of all hold times.
LONG_HOLD_QUANTILE = 0.95
# Cap each caller's weight, in opportunities, so high-volume callers cannot dominate the baseline.
MAX_PEER_WEIGHT = 100
# Minimum ratio of a caller's rate to the baseline rate for it to be flagged.
MIN_EXCESS = 2
# Family-wise error rate: the maximum fraction of runs that flag any normal caller by chance.
FALSE_POSITIVE_RATE = 0.01


def detect_anomalous_clients(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Fit a baseline of caller behavior and flag outliers.

    Publishes ``model`` with the baseline rate of each behavior, and ``callers`` with each caller's
    rates, its most anomalous behavior, that behavior's ``score`` and ``is_anomalous``.
    """
    output = output_folder(spark, output)
    with scratch_scope():
        behavior_counts = materialize(
            count_caller_behaviors(load(spark, data, "requests"))
        )
        model = publish(train_behavior_baseline(behavior_counts), f"{output}/model")
        return publish(score_callers(behavior_counts, model), f"{output}/callers")


def count_caller_behaviors(requests: DataFrame) -> DataFrame:
    """Count opportunities (``occasions``) and occurrences (``times``) per caller and behavior.

    A blind write is a commit that sets a key its transaction has not read. Only the first attempt
    is evaluated, because the reads have already been consumed when a commit is resent.
    """
    gathered = materialize(
        gather(requests).selectExpr("*", "commit_ms - ts_ms AS held_ms")
    )
    reads = gathered.filter(IS_READ)
    long_hold_ms = (
        reads.agg(F.percentile_approx("held_ms", LONG_HOLD_QUANTILE)).first()[0] or 0
    )
    requests_by_uid = requests.filter(EXPECTS_RESPONSE).groupBy(
        *CALLER_COLUMNS, "request_uid"
    )
    commits = (
        gathered.filter(f"NOT {IS_READ}")
        .join(summarize_transactions(gathered).select("seq", "n_unread_writes"), "seq")
        .groupBy(
            *CALLER_COLUMNS,
            "request_uid",
            F.expr(f"if({EXPECTS_RESPONSE}, NULL, seq) AS untokened"),
        )
    )
    observations = union_by_name(
        reads.selectExpr(
            *CALLER_COLUMNS, "'abandon' AS habit", "held_ms IS NULL AS shown"
        ),
        reads.selectExpr(
            *CALLER_COLUMNS,
            "'long_hold' AS habit",
            f"held_ms > {long_hold_ms} AS shown",
        ),
        commits.agg(
            *exprs("'blind_write' AS habit", f"{FIRST_UNREAD_WRITES} > 0 AS shown")
        ),
        requests_by_uid.agg(
            *exprs("'resend' AS habit", "min(seq) < max(seq) AS shown")
        ),
    )
    return (
        observations.filter("shown IS NOT NULL")
        .groupBy(*CALLER_COLUMNS, "habit")
        .agg(*exprs("count(*) AS occasions", "count_if(shown) AS times"))
    )


def train_behavior_baseline(behavior_counts: DataFrame) -> DataFrame:
    """Estimate each behavior's baseline rate (``normal_share``) and significance ``threshold``."""
    weight = f"least(occasions, {MAX_PEER_WEIGHT})"
    weighted_occurrences = f"round({weight} * times / occasions)"
    return behavior_counts.groupBy("habit").agg(
        *exprs(
            f"(sum({weighted_occurrences}) + 0.5D) / (sum({weight}) + 1) AS normal_share",
            f"sqrt(2 * ln(count(*) * {len(BEHAVIORS) / FALSE_POSITIVE_RATE})) AS threshold",
        )
    )


def score_callers(behavior_counts: DataFrame, model: DataFrame) -> DataFrame:
    """Score callers against the baseline, returning one row per caller.

    The score is the square root of the binomial deviance for a rate above the baseline, else 0.
    """
    deviance = """2 * (times * ln(share / normal_share)
        + coalesce((occasions - times) * ln((1 - share) / (1 - normal_share)), 0))"""
    ranking_key = "struct(flagged, score, habit)"
    # Broadcast the model, which has only one row per behavior.
    return (
        behavior_counts.join(F.broadcast(model), "habit")
        .selectExpr("*", "times / occasions AS share")
        .selectExpr(
            "*", f"if(share > normal_share, sqrt(greatest({deviance}, 0)), 0) AS score"
        )
        .selectExpr(
            "*",
            f"score > threshold AND share >= {MIN_EXCESS} * normal_share AS flagged",
        )
        .groupBy(*CALLER_COLUMNS)
        .agg(
            *exprs(
                *(
                    f"max(if(habit = '{behavior}', share, NULL)) AS {behavior}_share"
                    for behavior in BEHAVIORS
                ),
                f"max_by(if(score > 0, habit, NULL), {ranking_key}) AS striking_habit",
                f"max_by(score, {ranking_key}) AS score",
                "bool_or(flagged) AS is_anomalous",
            )
        )
    )

"""Forecast the next hour's request rate to plan capacity for recurring peaks.

The forecast is a seasonal profile (the mean of each minute of a repeating period) scaled to the
level of the last hour. The period is selected by leave-one-out cross-validation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitloom.functions.requests import TS_MS
from commitloom.functions.sql import exprs
from commitloom.functions.time import MINUTE_MS, floor_to
from commitloom.models.holdout import report_metrics
from commitloom.sources.inputs import TableLocations, load
from commitloom.sources.scratch import materialize, output_folder, scratch_scope
from commitloom.sources.tables import publish

# 2025-03-10 02:00 UTC.
DEFAULT_FORECAST_FROM_MS = 1_741_572_000_000

HORIZON_MINUTES = 60
PERIODS_MINUTES = (5, 10, 15, 30, 60, 24 * 60, 7 * 24 * 60)


def forecast_request_rate(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    from_ms: int = DEFAULT_FORECAST_FROM_MS,
) -> DataFrame:
    """Forecast per-minute request counts for the hour after ``from_ms`` from earlier requests.

    Publishes ``forecast`` and ``metrics``, which compares the mean absolute error with a baseline
    that always predicts the historical mean.
    """
    output = output_folder(spark, output)
    start = from_ms // MINUTE_MS
    with scratch_scope():
        counts = materialize(
            load(spark, data, "requests")
            .groupBy(*exprs(f"{floor_to(TS_MS, MINUTE_MS)} div {MINUTE_MS} AS minute"))
            .agg(*exprs("count(DISTINCT seq) AS n"))
        )
        past_counts = counts.filter(f"minute < {start}")
        stats = past_counts.selectExpr(
            f"coalesce(min(minute), {start})", "coalesce(sum(n), 0)"
        )
        history_start, total = stats.first()
        history = _fill_missing_minutes(counts, history_start, start)

        period = _select_seasonal_period(history, start - history_start)
        phase_sql = f"pmod(minute, {period}) AS phase"
        profile = materialize(
            history.groupBy(F.expr(phase_sql)).agg(F.avg("n").alias("typical"))
        )
        recent = history.filter(f"minute >= {start - HORIZON_MINUTES}").selectExpr(
            "n", phase_sql
        )
        level = recent.join(profile, "phase").selectExpr(
            "try_divide(sum(n), round(sum(typical), 3))"
        )
        forecast = (
            _fill_missing_minutes(counts, start, start + HORIZON_MINUTES)
            .selectExpr("*", phase_sql)
            .join(profile, "phase", "left")
            .withColumn("level", level.scalar())
            .selectExpr(
                f"minute * {MINUTE_MS} AS minute_ms",
                "n AS n_actual",
                "coalesce(typical * coalesce(level, 1), 0) AS n_forecast",
            )
        )
        published = publish(forecast, f"{output}/forecast")
    metrics = published.selectExpr(
        f"{period} AS period_minutes",
        "avg(abs(n_actual - n_forecast)) AS mean_error",
        f"avg(abs(n_actual - {total / max(start - history_start, 1)}D)) AS baseline_mean_error",
    )
    report_metrics(metrics, output)
    return published


def _fill_missing_minutes(counts: DataFrame, start: int, end: int) -> DataFrame:
    minutes = counts.sparkSession.range(start, end).toDF("minute")
    return minutes.join(counts, "minute", "left").fillna(0)


def _select_seasonal_period(history: DataFrame, n_minutes: int) -> int:
    """Return the period with the lowest leave-one-out error.

    The candidates are 1 (no seasonality) and every period with at least two cycles of history.
    """
    periods = [1, *(period for period in PERIODS_MINUTES if 2 * period <= n_minutes)]
    if periods == [1]:
        return 1
    with_phase = history.withColumn("period", F.explode(F.lit(periods))).selectExpr(
        "n", "period", "pmod(minute, period) AS phase"
    )
    sums = with_phase.groupBy("period", "phase").agg(
        *exprs("sum(n) AS total", "count(*) AS cycles")
    )
    errors = (
        with_phase.join(sums, ["period", "phase"])
        .groupBy("period")
        .agg(*exprs("round(avg(abs(n - (total - n) / (cycles - 1))), 6) AS error"))
    )
    return errors.orderBy("error", "period").first().period

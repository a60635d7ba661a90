"""Test that the models beat their baselines on held-out data without leaking future data."""

from collections import defaultdict
from random import Random
from statistics import mean, median

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from commitloom import models, plans
from commitloom.definitions import load_sql_definitions
from commitloom.models.forecast import DEFAULT_FORECAST_FROM_MS
from commitloom.models.holdout import DEFAULT_CUTOFF_MS
from commitloom.models.latency import score_latency
from commitloom.models.rejection import build_commit_features, score_rejection
from commitloom.sources.inputs import load
from commitloom.sources.tables import read_table
from tests.building import commit, read, write_tables
from tests.comparing import run_duckdb_query, collect_sorted_rows

CALL_MODELS = [models.predict_commit_rejection, models.predict_call_latency]


def load_calls(tables) -> list[dict]:
    responses_sql = load_sql_definitions(plans)["correlate_responses"]
    sent_sql = "SELECT DISTINCT call_id, epoch_us(sent_at) // 1000 AS sent_ms FROM client_calls"
    return run_duckdb_query(
        tables, f"FROM ({responses_sql}) JOIN ({sent_sql}) USING (call_id)"
    ).to_pylist()


@pytest.fixture(scope="module")
def trained(spark, samples, tmp_path_factory):
    """Map each call model to its output directory and its sample predictions by call ID."""
    output_dirs = {job: tmp_path_factory.mktemp(job.__name__) for job in CALL_MODELS}
    return {
        job: (output_dir, dict(job(spark, samples / "sf0.01", output_dir).collect()))
        for job, output_dir in output_dirs.items()
    }


def test_rejection_model_meets_auc_threshold_on_holdout(spark, samples, trained):
    output_dir, scores = trained[models.predict_commit_rejection]
    by_status = defaultdict(list)
    for call in load_calls(samples / "sf0.01"):
        if call["call_id"] in scores:
            by_status[call["status"]].append(scores[call["call_id"]])
    auc = mean(
        (pos > neg) + (pos == neg) / 2
        for pos in by_status[412]
        for neg in by_status[200]
    )
    assert auc >= 0.9
    assert read_table(spark, output_dir / "metrics").first().roc_area == pytest.approx(
        auc
    )

    inputs = (
        load(spark, samples / "sf0.01", table)
        for table in ("client_calls", "transfers")
    )
    rescored = score_rejection(
        build_commit_features(*inputs), read_table(spark, output_dir / "model")
    )
    assert scores.items() <= dict(rescored.collect()).items()


def test_latency_model_beats_per_request_type_median_baseline(spark, samples, trained):
    output_dir, predicted = trained[models.predict_call_latency]
    completed = [
        call for call in load_calls(samples / "sf0.01") if not call["timed_out"]
    ]
    train_latencies = defaultdict(list)
    for call in completed:
        if call["call_id"] not in predicted:
            train_latencies[call["request_type"]].append(call["latency_us"])
    medians = {kind: median(latencies) for kind, latencies in train_latencies.items()}
    held_out = [call for call in completed if call["call_id"] in predicted]
    error = median(
        abs(call["latency_us"] - predicted[call["call_id"]]) for call in held_out
    )
    baseline = median(
        abs(call["latency_us"] - medians[call["request_type"]]) for call in held_out
    )
    assert error <= 0.75 * baseline
    assert read_table(spark, output_dir / "metrics").first()[1:] == pytest.approx(
        (error, baseline), rel=0.01
    )

    calls = load(spark, samples / "sf0.01", "client_calls")
    rescored = score_latency(calls, read_table(spark, output_dir / "model")).select(
        "call_id", "predicted_us"
    )
    assert predicted.items() <= dict(rescored.collect()).items()


@pytest.mark.parametrize("job", CALL_MODELS)
def test_predictions_ignore_later_calls_and_responses_after_cutoff(
    spark, samples, trained, tmp_path, job
):
    now_ms = DEFAULT_CUTOFF_MS + 120_000
    for table, end_ms in [
        ("client_calls", now_ms),
        ("transfers", now_ms),
        ("responses", DEFAULT_CUTOFF_MS),
    ]:
        rows = pq.read_table(samples / f"sf0.01/{table}.parquet")
        history = rows.filter(pc.less(rows[1].cast("int64"), end_ms * 1000))
        pq.write_table(history[::-1], tmp_path / f"{table}.parquet")
    predictions = dict(job(spark, tmp_path).collect())
    assert predictions and predictions.items() <= trained[job][1].items()


@pytest.mark.parametrize("cutoff_ms", [0, DEFAULT_CUTOFF_MS])
@pytest.mark.parametrize(("job", "limit"), list(zip(CALL_MODELS, [1, 20_000_000])))
def test_scores_every_edge_case_call_even_without_training_data(
    spark, awkward, job, limit, cutoff_ms
):
    expected_ids = [
        call["call_id"]
        for call in load_calls(awkward)
        if call["sent_ms"] >= cutoff_ms
        if call["request_type"] == "COMMIT" or job is models.predict_call_latency
    ]
    results = job(spark, awkward, cutoff_ms=cutoff_ms).collect()
    assert expected_ids and sorted(call_id for call_id, _ in results) == sorted(
        expected_ids
    )
    assert all(0 <= value <= limit for _, value in results)


@pytest.mark.parametrize(("size", "gain"), [("sf0.01", 0.1), ("sf0.1", 0.4)])
def test_forecast_beats_mean_baseline(spark, samples, tmp_path, size, gain):
    counts_sql = (
        "SELECT epoch_us(ts) // 60000000 * 60000, count(DISTINCT seq) FROM requests"
    )
    counts = dict(
        collect_sorted_rows(
            run_duckdb_query(samples / size, f"{counts_sql} GROUP BY 1")
        )
    )
    train_mean = mean(
        counts.get(ms, 0) for ms in range(min(counts), DEFAULT_FORECAST_FROM_MS, 60_000)
    )
    forecast = models.forecast_request_rate(spark, samples / size, tmp_path).collect()

    assert [row.n_actual for row in forecast] == [
        counts.get(row.minute_ms, 0) for row in forecast
    ]
    error = mean(abs(row.n_actual - row.n_forecast) for row in forecast)
    baseline = mean(abs(row.n_actual - train_mean) for row in forecast)
    assert error <= (1 - gain) * baseline
    assert read_table(spark, tmp_path / "metrics").first()[1:] == pytest.approx(
        (error, baseline)
    )


def test_forecast_detects_seasonality_and_ignores_future_data(spark, tmp_path):
    history = [minute for minute in range(0, 120, 10) for _ in range(5)]
    log = [
        read(seq, minute * 60_000, None)
        for seq, minute in enumerate(history + [123] * 99)
    ]
    forecast = models.forecast_request_rate(
        spark, write_tables(tmp_path, requests=log * 2), from_ms=7_200_000
    )
    assert sorted(forecast.collect()) == [
        (minute * 60_000, 99 * (minute == 123), 5 * (minute % 10 == 0))
        for minute in range(120, 180)
    ]


def test_forecast_is_zero_without_history(spark, empty):
    forecast = models.forecast_request_rate(spark, empty)
    assert [row[1:] for row in forecast.collect()] == [(0, 0)] * 60


def test_flags_only_clients_with_injected_anomalies(spark, tmp_path):
    rng, log = Random(9), []
    anomalies = {"abandon": 1_500, "resend": 100, "long_hold": 100, "blind_write": 100}
    for host, n_transactions in (
        anomalies | {f"normal {n}": 3 + 3 * n for n in range(50)}
    ).items():
        for _ in range(n_transactions):
            inject = {
                kind: rng.random() < (0.6 if kind == host else 0.03)
                for kind in anomalies
            }
            seq = 3 * len(log)
            hold_ms = 60_000 if inject["long_hold"] else rng.randrange(100)
            requests = [] if inject["blind_write"] else [read(seq, 0, f"t{seq}", "k")]
            requests += (
                [] if inject["abandon"] else [commit(seq + 2, hold_ms, f"t{seq}", k=1)]
            )
            requests += (
                [requests[0] | {"seq": seq + 1}]
                if requests and inject["resend"]
                else []
            )
            log += [row | {"response_host": host} for row in requests]
    clients = models.detect_anomalous_clients(
        spark, write_tables(tmp_path, requests=log)
    )
    flagged = clients.filter("is_anomalous").select("response_host", "striking_habit")
    assert dict(flagged.collect()) == {kind: kind for kind in anomalies}
    assert clients.count() == 54


def test_blind_write_share_counts_unread_keys_but_not_resends(spark, tmp_path):
    commit_request = commit(4, 1, "u", a=1)
    logs = {
        "blind": [read(1, 0, "t", "a"), commit(2, 1, "t", z=1)],
        "resends": [read(3, 0, "u", "a"), commit_request, commit_request | {"seq": 5}],
    }
    log = [row | {"response_host": host} for host, rows in logs.items() for row in rows]
    clients = models.detect_anomalous_clients(
        spark, write_tables(tmp_path, requests=log)
    )
    shares = clients.select("response_host", "blind_write_share")
    assert collect_sorted_rows(shares) == [("blind", 1), ("resends", 0)]


def test_each_edge_case_client_gets_one_finite_score(sliced_spark, awkward):
    clients = models.detect_anomalous_clients(sliced_spark, awkward).filter(
        "score BETWEEN 0 AND 100"
    )
    expected = run_duckdb_query(
        awkward, "SELECT DISTINCT response_host, response_port FROM requests"
    )
    assert collect_sorted_rows(
        clients.select("response_host", "response_port")
    ) == collect_sorted_rows(expected)

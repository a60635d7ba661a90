"""Test that streaming results are unaffected by batch boundaries, restarts and failures."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from commitloom import plans, streaming
from commitloom.definitions import load_sql_definitions
from commitloom.operators.expiry import find_uncommitted_reads
from commitloom.operators.gather import gather
from commitloom.sources.balance_store import BalanceStore
from commitloom.sources.keyed import read_keyed_table
from commitloom.sources.scratch import materialize
from commitloom.sources.steps import StepTable, read_latest_step, read_steps
from commitloom.sources.tables import publish
from commitloom.streaming import StreamOptions
from tests.building import (
    balance,
    commit,
    deliver,
    make_dataframe,
    read,
    request,
    write_tables,
)
from tests.comparing import (
    assert_same_table,
    run_duckdb_query,
    sort_rows,
    collect_sorted_rows,
)

SQL_DEFINITIONS = load_sql_definitions(streaming)
STREAMED_TABLES = (
    "requests",
    "resolved_requests",
    "store_writes",
    "client_calls",
    "responses",
)
OPEN_INPUT_OPTIONS = StreamOptions(max_files_per_batch=1, input_ends=False)
FINAL_INPUT_OPTIONS = StreamOptions(max_files_per_batch=1)


def run_stream_with_restart(spark, job, source_dir, work_dir):
    """Deliver each log as three files, one per batch, and restart the stream before the last.

    Response chunks arrive in reverse order, so calls and responses each arrive first at times.
    """
    (work_dir / "balances.parquet").symlink_to(f"{source_dir}/balances.parquet")
    for chunks, options in [((0, 1), OPEN_INPUT_OPTIONS), ((2,), FINAL_INPUT_OPTIONS)]:
        for table in STREAMED_TABLES:
            rows = pq.read_table(f"{source_dir}/{table}.parquet")
            size = len(rows) // 3 + 1
            for chunk in chunks:
                deliver(
                    work_dir,
                    table,
                    rows.slice(
                        (2 - chunk if table == "responses" else chunk) * size, size
                    ),
                )
        result_df = job(spark, work_dir, work_dir / "out", options)
    return result_df


@pytest.fixture(scope="module")
def results(run_ahead, spark, awkward, tmp_path_factory):
    def run_job(job):
        work_dir = tmp_path_factory.mktemp(job)
        return run_stream_with_restart(
            spark, getattr(streaming, job), awkward, work_dir
        ).toArrow()

    return run_ahead(test_stream_in_pieces_matches_its_definition, run_job)


@pytest.mark.parametrize("job", SQL_DEFINITIONS)
def test_stream_in_pieces_matches_its_definition(results, awkward, job):
    assert_same_table(
        results[frozenset({job})].result(),
        run_duckdb_query(awkward, SQL_DEFINITIONS[job]),
    )


def test_service_recovers_from_failures_between_verdicts_and_responses(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path, balances=[balance("alice", 100, 1), balance("bob", 50, 1)]
    )
    output_dir = tmp_path / "out"
    failing_steps = {0, 1}
    original_write = StepTable.write

    def write_or_fail(table, step, rows):
        if "entries" in table.columns and step in failing_steps:
            failing_steps.remove(step)
            raise OSError("made-up failure")
        return original_write(table, step, rows)

    monkeypatch.setattr(StepTable, "write", write_or_fail)
    transfer = [read(1, 10, "t", "alice", "bob"), commit(2, 11, "t", alice=50, bob=100)]
    buffered = [read(3, 50_000, "u", "bob"), commit(4, 50_001, "u", bob=7)]
    quarantined = [
        commit(5, 12, "late", bob=0),
        request(6, 50_000, "odd", request_type="PING"),
    ]
    deliver(tmp_path, "requests", transfer + buffered + quarantined)

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        streaming.stream_transaction_service(spark, data_dir, output_dir)
    verdicts_df = read_steps(spark, output_dir / "verdicts").select("seq", "reason")
    assert collect_sorted_rows(verdicts_df) == [(2, "OK"), (5, "LATE")]
    with pytest.raises(OSError, match="made-up failure"):
        streaming.stream_transaction_service(spark, data_dir, output_dir)

    # The input was marked as ended, so verdicts up to that point are final and this commit is late.
    deliver(
        tmp_path,
        "requests",
        [transfer[1], commit(7, 50_000, "u"), read(8, 50_002, "v", "bob")],
    )
    responses_df = streaming.stream_transaction_service(spark, data_dir, output_dir)

    assert collect_sorted_rows(
        responses_df.select("seq", "status", "account_key", "amount")
    ) == [
        (1, 0, "alice", 100),
        (1, 0, "bob", 50),
        (2, 200, "alice", 50),
        (2, 200, "bob", 100),
        (3, 0, "bob", 100),
        (4, 200, "bob", 7),
        (5, 412, "bob", 0),
        (7, 412, None, None),
        (8, 0, "bob", 7),
    ]
    balances_df = BalanceStore(spark, f"{output_dir}/balances").read()
    assert collect_sorted_rows(balances_df) == [
        ("alice", 50, 11, 1),
        ("bob", 7, 50_001, 2),
    ]
    quarantine_df = read_steps(spark, output_dir / "quarantine").select("seq", "reason")
    assert collect_sorted_rows(quarantine_df) == [
        (5, "LATE"),
        (6, "UNKNOWN_TYPE"),
        (7, "LATE"),
    ]
    assert collect_sorted_rows(
        read_steps(spark, output_dir / "redelivered").select("seq")
    ) == [(2,)]


def test_expiry_state_retains_only_reads_of_open_transactions(spark, tmp_path):
    requests = [
        read(1, 0, "on time", "k"),
        read(2, 0, "slow", "k"),
        read(3, 100, "slow", "j"),
    ]
    requests += [
        commit(4, 100, "on time"),
        read(5, 101, "slow"),
        read(6, 150, "open", "k"),
    ]
    requests += [commit(7, 201, "slow"), request(8, 250, None)]
    data_dir = write_tables(tmp_path, requests=requests)
    expired_df = streaming.stream_expire_transactions(
        spark, data_dir, tmp_path, cleanup_ms=100
    )
    assert collect_sorted_rows(expired_df) == [("slow", 0, 100, 2, 2)]
    assert collect_sorted_rows(
        read_latest_step(spark, tmp_path / "restart/open_reads").select("seq")
    ) == [(6,)]


def test_expiry_job_count_does_not_scale_with_monitor_duration(spark):
    job_counts, sc = {}, spark.sparkContext
    for hours in (2, 48):
        requests = [read(n, 600_000 * n, "monitor", "k") for n in range(6 * hours)]
        reads_df = materialize(gather(make_dataframe(spark, "requests", requests)))
        sc.setJobGroup(f"{hours} hours", "")
        rows = (
            find_uncommitted_reads(reads_df, 3_600_000)
            .select("seq", "opened_ms")
            .collect()
        )
        job_counts[hours] = len(sc.statusTracker().getJobIdsForGroup(f"{hours} hours"))
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert dict(rows) == {n: 600_000 * (n - n % 7) for n in range(6 * hours)}
    assert job_counts[48] <= job_counts[2] + 1


def test_reads_return_balances_as_of_arrival(spark, tmp_path):
    for seq, amount in [(1, 10), (2, 20)]:
        publish(
            make_dataframe(spark, "balances", [balance("k", amount, seq)]),
            f"{tmp_path}/balances.parquet",
        )
        deliver(tmp_path, "requests", [read(1, 0, "t", "k"), read(seq, 0, "t", "k")])
        responses_df = streaming.stream_answer_reads(spark, tmp_path, tmp_path / "out")
    assert collect_sorted_rows(responses_df.select("seq", "amount")) == [
        (1, 10),
        (2, 20),
    ]


def test_late_response_reassigns_outcome_to_earlier_windows(spark, tmp_path):
    call = {
        "call_id": 1,
        "sent_at": 0,
        "request_uid": "u",
        "transfer_id": 1,
        "request_type": "COMMIT",
    }
    deliver(tmp_path, "client_calls", [call])
    for response_id, seconds in [(1, 19), (2, 1)]:
        response = {"response_id": response_id, "received_at": seconds * 10**6}
        deliver(tmp_path, "responses", [response | {"request_uid": "u", "status": 200}])
    metrics_df = streaming.stream_load_metrics(
        spark, tmp_path, tmp_path / "out", FINAL_INPUT_OPTIONS
    )
    assert collect_sorted_rows(
        metrics_df.select("window_end_ms", "n_completed", "latency_p50")
    ) == sort_rows((end_ms, 1, 1_000.0) for end_ms in range(5_000, 35_000, 5_000))


def test_archive_stores_each_request_exactly_once_and_unchanged(
    spark, awkward, tmp_path
):
    run_stream_with_restart(spark, streaming.stream_land_requests, awkward, tmp_path)
    new_checkpoint_options = StreamOptions(restart=str(tmp_path / "another restart"))
    streaming.stream_land_requests(
        spark, tmp_path, tmp_path / "out", new_checkpoint_options
    )
    archive_df = spark.read.parquet(f"{tmp_path}/out/archive").drop("date", "hour")
    requests_df = spark.read.parquet(f"{awkward}/requests.parquet")
    assert sorted(map(repr, archive_df.collect())) == sorted(
        set(map(repr, requests_df.collect()))
    )


def test_hot_key_counts_are_within_error_bounds_and_rare_keys_are_evicted(
    spark, tmp_path
):
    exact_counts = Counter()
    for batch in range(4):
        keys = (
            ["steady"] * 20
            + ["lukewarm"] * 15
            + ["late riser"] * (77 if batch == 3 else 1)
        )
        keys += ["faded"] * (60 if batch == 0 else 0)
        keys += [f"rare {batch} {index}" for index in range(4_000 - len(keys))]
        exact_counts.update(keys)
        deliver(
            tmp_path, "requests", [read(0, 0, None, key, key, None) for key in keys]
        )
        if batch % 2:
            hot_keys = streaming.stream_hot_keys(
                spark, tmp_path, tmp_path / "out", FINAL_INPUT_OPTIONS
            ).collect()

    assert {row.account_key for row in hot_keys} == {"steady", "late riser"}
    for row in hot_keys:
        assert row.total_requests == 16_000
        assert 0 <= exact_counts[row.account_key] - row.approx_requests <= 8
    assert read_latest_step(spark, tmp_path / "out/restart/counters").count() == 5


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    session = spark.newSession()
    deliver(tmp_path, "requests", [read(1, 0, "t")])
    options = StreamOptions(trigger_interval="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_count_requests, session, tmp_path, None, options
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = session.streams.active
        try:
            query.processAllAvailable()
            deliver(tmp_path, "requests", [commit(2, 0, "t"), request(3, 0, "t")])
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result()) == [(3, 1, 1, 1)]


def test_new_validator_bootstraps_from_previous_last_writes(spark, tmp_path):
    def make_attempt(seq, ms, seen):
        return [
            request(seq, ms, "t", request_type="READ", kvs=[("k", 0.0, seen)]),
            request(seq + 1, ms, "t", request_type="COMMIT", kvs=[("k", 1.0, 0)]),
        ]

    old_dir = write_tables(
        tmp_path / "old", resolved_requests=make_attempt(1, 10, seen=5)
    )
    new_dir = write_tables(
        tmp_path / "new",
        resolved_requests=make_attempt(3, 20, 5) + make_attempt(5, 30, 10),
    )
    plans.last_writes(spark, old_dir, old_dir)
    verdicts_df = streaming.stream_versioned_verdicts(
        spark, new_dir, last_writes=f"{old_dir}/last_writes"
    )
    assert collect_sorted_rows(verdicts_df.select("seq", "reason")) == [
        (4, "STALE_READ"),
        (6, "OK"),
    ]


def test_live_balance_store_can_be_audited(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, balances=[balance("a", 1, 10), balance("b", 2, 10)]
    )
    for write_id, stamp in [(1, 20), (2, 0), (2, 0)]:
        store_write = {
            "write_id": write_id,
            "applied_at": 0,
            "account_key": "a",
            "amount": 5,
        }
        deliver(tmp_path, "store_writes", [store_write | {"stamp": stamp}])
    streaming.stream_upsert_balances(
        spark, data_dir, tmp_path / "out", FINAL_INPUT_OPTIONS
    )
    audit_df = plans.audit_balances(spark, {"balances": tmp_path / "out/balances"})
    assert audit_df.select("total_amount", "n_rows").first() == (7, 2)
    quarantine_df = read_keyed_table(spark, tmp_path / "out/quarantine", "write_id")
    assert collect_sorted_rows(quarantine_df.select("write_id", "reason")) == [
        (2, "STAMP_NOT_POSITIVE")
    ]


def test_outcome_rates_include_arbitrarily_late_responses(spark, tmp_path):
    for response_id, seconds in enumerate([1_000, 1_000, 0]):
        response = {
            "response_id": response_id,
            "received_at": seconds * 10**6,
            "status": 200,
        }
        deliver(tmp_path, "responses", [response])
    rates_df = streaming.stream_outcome_rates(
        spark, tmp_path, None, FINAL_INPUT_OPTIONS
    )
    assert [row.n_committed for row in sorted(rates_df.collect())] == [1] * 6 + [2] * 6


def test_response_timestamped_before_call_does_not_replace_slow_response(
    spark, tmp_path
):
    call = {
        "call_id": 1,
        "sent_at": 5_000_000,
        "request_uid": "u",
        "request_type": "READ",
    }
    deliver(tmp_path, "client_calls", [call])
    for response_id, seconds in [(1, 25), (2, 0)]:
        response = {"response_id": response_id, "received_at": seconds * 10**6}
        deliver(tmp_path, "responses", [response | {"request_uid": "u", "status": 0}])
    outcomes_df = streaming.stream_correlate_responses(
        spark, tmp_path, None, FINAL_INPUT_OPTIONS
    )
    assert collect_sorted_rows(outcomes_df) == [(1, "u", False, 1, 0, 20_000_000)]


def test_archive_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    data_dir = write_tables(tmp_path, requests=[read(1, 0, "t")])
    staging_dir = (
        tmp_path
        / "out/archive/_temporary/0/task_1_0000_m_000000/date=1970-01-01/hour=0"
    )
    write_tables(staging_dir, requests=[read(1, 0, "t")])
    assert (
        streaming.stream_land_requests(spark, data_dir, tmp_path / "out")
        .first()
        .n_requests
        == 1
    )

"""Test the ordered streaming jobs with partitioned logs, out-of-order files and idle sources."""

import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from commitloom import plans, streaming
from commitloom.runtime import run_concurrently
from commitloom.sources.inputs import load, load_hour
from commitloom.sources.steps import read_steps
from commitloom.streaming import StreamOptions
from tests.building import (
    balance,
    commit,
    deliver,
    field,
    read,
    length_prefixed,
    write_tables,
)
from tests.comparing import collect_sorted_rows

ONE_FILE_PER_BATCH = StreamOptions(max_files_per_batch=1)
HOUR_MS = 3_600_000


class FailOnceStore:
    """Unversioned in-memory store that raises once, just after applying its first writes."""

    def __init__(self):
        self.rows, self._has_failed = {}, False

    def start_from(self, balances):
        if not self.rows:
            self.rows = {
                key: (amount, us // 1000) for key, amount, us in balances.collect()
            }

    def lookup(self, keys):
        matches = [
            (key, *self.rows[key]) for (key,) in keys.collect() if key in self.rows
        ]
        schema = "account_key STRING, amount DOUBLE, stamp BIGINT"
        return keys.sparkSession.createDataFrame(matches, schema)

    def apply(self, step, writes):
        updates = {
            row.account_key: (row.amount, row.stamp)
            for row in writes.sort("stamp").collect()
        }
        self.rows |= updates
        if updates and not self._has_failed:
            self._has_failed = True
            raise OSError("made-up failure")


def make_request_frame(frame_id, received_ms, kind, payload, uid=0):
    body = (
        field(1, uid) + field(2, b"token") + field(5, b"t") + field(6, kind) + payload
    )
    return {
        "frame_id": frame_id,
        "received_at": 1000 * received_ms,
        "raw_frame": length_prefixed(body),
    }


def make_read_frame(frame_id, received_ms, **kwargs):
    return make_request_frame(
        frame_id, received_ms, 1, field(7, field(1, b"k")), **kwargs
    )


def make_commit_frame(frame_id, received_ms, amount, **kwargs):
    return make_request_frame(
        frame_id,
        received_ms,
        2,
        field(8, field(1, field(1, b"k") + field(2, amount))),
        **kwargs,
    )


def test_out_of_order_file_gets_verdicts_and_only_duplicates_are_excluded(
    spark, tmp_path
):
    newer = [read(4, 30_000, "u", "b"), commit(5, 30_001, "u", b=1)]
    deliver(tmp_path, "requests", newer)
    older = [
        read(1, 20_000, "t", "a"),
        commit(2, 20_001, "t", a=1),
        commit(3, 5, "late"),
    ]
    deliver(tmp_path, "requests", [*older, newer[1]])
    verdicts = streaming.stream_commit_verdicts(
        spark, tmp_path, tmp_path / "out", ONE_FILE_PER_BATCH
    )
    assert collect_sorted_rows(verdicts.select("seq", "reason")) == [
        (2, "OK"),
        (3, "LATE"),
        (5, "OK"),
    ]
    assert collect_sorted_rows(
        read_steps(spark, tmp_path / "out/redelivered").select("seq")
    ) == [(5,)]


def test_archive_feeds_downstream_jobs_and_supports_partition_pruning(
    spark, tmp_path, capsys
):
    log = [
        read(1, 0, "t", "k"),
        commit(2, 1, "t", k=1),
        read(3, 2, "idle"),
        read(4, 2 * HOUR_MS, "u"),
    ]
    unpartitioned = write_tables(tmp_path, requests=log, balances=[])
    streaming.stream_land_requests(spark, unpartitioned, tmp_path)
    data = {"requests": tmp_path / "archive", "balances": tmp_path / "balances.parquet"}
    expected_counts = {
        plans.replay_hourly_increments: 2,
        streaming.stream_commit_verdicts: 1,
        streaming.stream_transaction_service: 4,
        streaming.stream_gather_transactions: 1,
        streaming.stream_expire_transactions: 1,
    }
    counts = run_concurrently(
        spark, *(lambda job=job: job(spark, data).count() for job in expected_counts)
    )
    assert counts == list(expected_counts.values())

    assert (
        load(spark, data, "requests").schema
        == load(spark, unpartitioned, "requests").schema
    )
    hour_requests = load_hour(spark, data, 2 * HOUR_MS)
    hour_requests.explain("formatted")
    (filters,) = re.findall("PartitionFilters.*", capsys.readouterr().out)
    assert "= 1970-01-01" in filters and "= 2" in filters and hour_requests.count() == 1


def test_heartbeats_flush_buffered_requests_with_custom_store(spark, tmp_path):
    data = write_tables(tmp_path, balances=[balance("k", 10, 1)])
    store = FailOnceStore()
    options = StreamOptions(heartbeats=f"{tmp_path}/heartbeats.parquet")

    def run_service(*heartbeats):
        deliver(
            tmp_path,
            "heartbeats",
            [{"heartbeat_no": n, "ts": 1000 * ms} for n, ms in heartbeats],
        )
        responses = streaming.stream_live_service(
            spark, data, tmp_path / "out", options, store=store
        )
        return collect_sorted_rows(
            responses.select("frame_id", "status", "amount", "heartbeat_no")
        )

    malformed_frame = {"frame_id": 5, "received_at": 10**12, "raw_frame": b"\x07"}
    frames = [
        make_read_frame(1, 0),
        make_commit_frame(2, 10, 7.0),
        make_read_frame(3, 25_000),
    ]
    deliver(
        tmp_path,
        "request_frames",
        [*frames, make_read_frame(4, 30_000), malformed_frame],
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_service((1, 45_000), (2, 45_001), (3, 50_000))
    deliver(tmp_path, "request_frames", [make_commit_frame(6, 29_999, 1.0)])
    deliver(
        tmp_path,
        "request_frames",
        [make_commit_frame(7, 50_000, 2.0), make_read_frame(8, 60_000)],
    )

    assert run_service((4, 80_000)) == [
        (1, 0, 10, 0),
        (2, 200, 7, 0),
        (3, 0, 7, 2),
        (4, 0, 7, 0),
        (6, 412, 1, 0),
        (7, 200, 2, 4),
    ]
    assert store.rows == {"k": (2, 50_000)}
    assert read_steps(spark, tmp_path / "out/heartbeats").count() == 4
    assert read_steps(spark, tmp_path / "out/broken_frames").count() == 1


def test_wall_clock_heartbeats_flush_single_transaction_with_client_event_time(
    spark, tmp_path
):
    session = spark.newSession()
    data = write_tables(tmp_path, balances=[])
    deliver(
        tmp_path,
        "request_frames",
        [make_commit_frame(1, 0, 7.0, uid=9), make_read_frame(2, 1, uid=8)],
    )
    options = StreamOptions(
        trigger_interval="200 milliseconds",
        heartbeats="clock",
        event_time="timestamp_millis(uid)",
    )
    responses_dir = tmp_path / "responses"
    deadline = time.monotonic() + 180
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_live_service, session, data, tmp_path, options
        )
        while time.monotonic() < deadline and not any(
            responses_dir.glob("*/*/_SUCCESS")
        ):
            assert not future.done(), future.exception()
            time.sleep(0.1)
        for query in session.streams.active:
            query.stop()
    responses = read_steps(spark, responses_dir).selectExpr(
        "seq", "status", "heartbeat_no > 0"
    )
    assert collect_sorted_rows(responses) == [(1, 200, True), (2, 0, True)]

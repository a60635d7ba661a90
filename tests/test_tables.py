"""Tests for published tables, step tables, keyed tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from commitloom.operators.incremental import OpenReadStore
from commitloom.sources import keyed
from commitloom.sources.files import ManagedFolder
from commitloom.sources.inputs import load
from commitloom.sources.keyed import KeyedTable
from commitloom.sources.scratch import (
    IterationState,
    materialize,
    scratch_scope,
    shared_folder,
)
from commitloom.sources.steps import StepTable
from commitloom.sources.tables import publish, read_table
from commitloom.streaming import stream_count_requests
from tests.building import commit, make_dataframe, read
from tests.comparing import collect_sorted_rows


def get_table_folder(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_publish_is_atomic_for_readers(spark, tmp_path):
    original_df = publish(spark.range(2), str(tmp_path))
    failing_df = spark.range(8).selectExpr(
        "if(id < 7, id, raise_error('made-up failure')) AS id"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        publish(failing_df, str(tmp_path))
    assert collect_sorted_rows(read_table(spark, tmp_path)) == [(0,), (1,)]

    publish(spark.range(5, 6), str(tmp_path))
    assert collect_sorted_rows(read_table(spark, tmp_path)) == [(5,)]
    assert collect_sorted_rows(original_df) == [(0,), (1,)]


def test_missing_location_error_includes_table_name(spark):
    with pytest.raises(ValueError, match="balances"):
        load(spark, {"requests": "somewhere"}, "balances")


def test_repeated_step_overwrites_previous_output(spark, tmp_path):
    table = StepTable(spark, str(tmp_path), "id BIGINT")
    assert table.read().isEmpty()
    for step, value in [(-1, 1), (10, 2), (9, 3), (10, 4)]:
        table.write(step, spark.range(value, value + 1))
    assert collect_sorted_rows(table.read()) == [(1,), (3,), (4,)]
    assert collect_sorted_rows(table.latest()) == [(4,)]
    assert collect_sorted_rows(table.latest(before=10)) == [(3,)]


def test_retention_deletes_only_steps_written_by_same_instance(spark, tmp_path):
    StepTable(spark, str(tmp_path), "id BIGINT").write(0, spark.range(1))
    table = StepTable(spark, str(tmp_path), "id BIGINT", keep=2)
    for step in range(1, 5):
        table.write(step, spark.range(1))
    assert sorted(table.steps()) == [0, 3, 4]


def test_compaction_preserves_current_and_recent_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key BIGINT, n BIGINT",
        ["key"],
        ["sum(n) AS n"],
        compact_after=2,
    )
    for step in [0, 1, 1, 2, 3, 4, 5, 6]:
        table.upsert(step, spark.range(step % 2 + 1).selectExpr("id AS key", "1 AS n"))
    segments = {Path(file).parts[-3] for file in table.read().inputFiles()}
    assert segments == {"steps_0_3_2", "steps_4_5_1", "steps_6_6_0"}
    assert collect_sorted_rows(table.read()) == [(0, 7), (1, 3)]
    assert collect_sorted_rows(table.read(before=4)) == [(0, 4), (1, 2)]
    assert collect_sorted_rows(
        table.read(before=5, matching=spark.range(1, 3).toDF("key"))
    ) == [(1, 2)]


def test_compacted_steps_expire_and_cannot_be_replayed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "HISTORY", 1)
    table = KeyedTable(
        spark, str(tmp_path), "key BIGINT, n BIGINT", ["key"], compact_after=2
    )
    for step in range(3):
        table.upsert(step, spark.sql(f"SELECT {step} AS key, 1 AS n"))
    assert {folder.name for folder in tmp_path.iterdir()} == {
        "steps_0_1_1",
        "steps_2_2_0",
    }
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 1), (2, 1)]
    with pytest.raises(ValueError, match="before step 1"):
        table.read(before=1)


def test_small_step_avoids_full_table_scan_and_rewrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "ROW_GROUP_BYTES", 32 << 10)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    table = KeyedTable(
        session, str(tmp_path), "key BIGINT, n BIGINT", ["key"], compact_after=2
    )
    table.seed(session.range(500_000).selectExpr("id AS key", "0 AS n"))
    for step in range(4):
        table.upsert(step, session.sql(f"SELECT {step} AS key, 1 AS n"))

    matched_df = table.read(matching=session.range(2, 6).toDF("key"))
    assert sorted(matched_df.collect()) == [(2, 1), (3, 1), (4, 0), (5, 0)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 4 <= scan.metrics().apply("numOutputRows").value() < 25_000
    assert session.read.parquet(f"{tmp_path}/steps_[0-9]*/*").count() == 4 + 4 + 4


def test_abandoned_reads_are_written_once(spark, tmp_path):
    store = OpenReadStore(spark, str(tmp_path))
    open_reads = [read(n, 0, f"t{n}", "k") for n in range(50)]
    batches = [open_reads, [commit(50, 1, "t7"), read(51, 2, "t7")]]
    changes = [
        store.upsert(
            step, store.gather(step, make_dataframe(spark, "requests", log))[1]
        )
        for step, log in enumerate(batches)
    ]
    assert collect_sorted_rows(changes[1].select("seq", "n")) == [(51, 1), (7, -1)]
    assert {row.seq for row in store.read().collect()} == {*range(50), 51} - {7}


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_dir = get_table_folder(materialize(spark.range(1)))
    with scratch_scope():
        inner_dir = get_table_folder(materialize(spark.range(1)))
    assert outer_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and not inner_dir.exists()


def test_iteration_state_retains_only_latest_table(spark):
    state = IterationState()
    first_df = state.replace(spark.range(1))
    second_df = state.replace(first_df.selectExpr("id + 1 AS id"))
    assert collect_sorted_rows(second_df) == [(1,)]
    assert not get_table_folder(first_df).exists()


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_reads_logs_in_non_parquet_formats(spark, tmp_path, file_format):
    log_df = make_dataframe(
        spark, "requests", [read(1, 5, "t", "k", None), commit(2, 6, "t", k=1.5)]
    )
    data = {"requests": tmp_path / f"log.{file_format}"}
    log_df.write.save(str(data["requests"]), file_format)
    assert collect_sorted_rows(load(spark, data, "requests")) == collect_sorted_rows(
        log_df
    )
    assert collect_sorted_rows(stream_count_requests(spark, data)) == [(2, 1, 1, 0)]

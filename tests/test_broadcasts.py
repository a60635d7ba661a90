"""Tests that graph iterations never broadcast a table whose size scales with the graph."""

from threading import Lock

import pytest

from commitloom import plans
from commitloom.sources import scratch
from tests.building import commit, write_tables


@pytest.fixture
def broadcasting(monkeypatch, capsys) -> list[list[str]]:
    """Record the columns of each intermediate DataFrame whose plan has a BroadcastExchange."""
    original_store = scratch._store
    recorded_columns = []
    lock = Lock()

    def store_spy(df, spark):
        with lock:
            df.explain()
            if "BroadcastExchange" in capsys.readouterr().out:
                recorded_columns.append(df.columns)
        return original_store(df, spark)

    monkeypatch.setattr(scratch, "_store", store_spy)
    return recorded_columns


def test_sharding_broadcasts_only_heaviest_key_assignments(
    spark, tmp_path, broadcasting
):
    requests = [
        commit(n, n, f"t{n}", **{f"k{n}": 1, f"k{n + 1}": 1}) for n in range(20)
    ]
    shards_df = plans.assign_key_shards(
        spark, write_tables(tmp_path, requests=requests), n_shards=2
    )
    assert shards_df.count() == 21
    # The two joins that build the graph run only once, and Spark may auto-broadcast this small input.
    graph_columns = [["unit", "account_key"], ["source", "target", "weight"]]
    assert broadcasting == [*graph_columns, ["node", "load", "shard"]]


def test_cycle_detection_does_not_broadcast(spark, tmp_path, broadcasting):
    cyclic_writes = [("a", "t"), ("a", "u"), ("b", "u"), ("b", "t")]
    writes = [
        {
            "write_id": n,
            "applied_at": 0,
            "account_key": key,
            "stamp": n,
            "transaction_id": txn_id,
        }
        for n, (key, txn_id) in enumerate(cyclic_writes, 1)
    ]
    data_dir = write_tables(tmp_path, store_writes=writes, responses=[], balances=[])
    assert plans.serialization_cycles(spark, data_dir).count() == 2
    assert broadcasting == []

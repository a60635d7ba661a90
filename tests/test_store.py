"""Test the output tables of the store maintenance and settlement jobs."""

import pyarrow.parquet as pq
import pytest

from commitloom import plans
from commitloom.plans import transfers
from commitloom.sources.inputs import load
from commitloom.sources.tables import read_table
from tests.building import balance, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows


def write(write_id, key, amount, stamp):
    return {
        "write_id": write_id,
        "applied_at": 0,
        "account_key": key,
        "amount": amount,
        "stamp": stamp,
    }


def make_transfer(transfer_id, source, target, amount, address="caller.invalid:7"):
    return {
        "transfer_id": transfer_id,
        "requested_at": transfer_id * 1_000_000,
        "client_address": address,
        "source_key": source,
        "target_key": target,
        "amount": amount,
    }


@pytest.fixture
def store(spark, tmp_path):
    unchanged_balance = {"account_key": "kept", "amount": None, "write_time_us": 5_999}
    change_feed = [
        write(1, "a", 3, 30),
        write(2, "a", 2, 20),
        write(3, "a", 4, 30),
        write(4, "kept", 9, 5),
    ]
    change_feed += [write(5, "new", None, 25), write(6, "a", 7, 0)] * 2
    transfer_rows = [
        make_transfer(1, "a", "b", 0.25),
        make_transfer(2, "c", "d", 1, "no port"),
        make_transfer(3, "a", "a", 1),
    ]
    transfer_rows += [
        make_transfer(4, None, "a", 1),
        make_transfer(5, "a", "b", None),
        make_transfer(6, "a", "b", float("nan")),
    ]
    return write_tables(
        tmp_path / "in",
        balances=[balance("a", 1, 10), unchanged_balance],
        store_writes=change_feed,
        transfers=transfer_rows,
    )


def test_upsert_is_idempotent(spark, store, tmp_path):
    expected = [("a", 3, 30_000), ("kept", None, 5_999), ("new", 0, 25_000)]
    plans.upsert_store_writes(spark, store, tmp_path)
    assert collect_sorted_rows(read_table(spark, tmp_path / "balances")) == expected
    assert collect_sorted_rows(
        read_table(spark, tmp_path / "quarantine").select("write_id")
    ) == [(6,)]

    rerun_inputs = {
        "balances": tmp_path / "balances",
        "store_writes": f"{store}/store_writes.parquet",
    }
    rerun_result = plans.upsert_store_writes(spark, rerun_inputs, tmp_path)
    assert {row.outcome for row in rerun_result.collect()} == {"KEPT"}
    assert collect_sorted_rows(read_table(spark, tmp_path / "balances")) == expected


def test_restored_table_matches_store_schema(spark, store, tmp_path):
    plans.restore_balances_asof(spark, store, tmp_path, restore_point_ms=25)
    restored = read_table(spark, tmp_path / "restored_balances")
    assert restored.schema == load(spark, store, "balances").schema
    assert collect_sorted_rows(restored) == [("a", 2, 20_000), ("kept", 0, 5_000)]


def test_compaction_keeps_version_at_retention_cutoff_and_latest_before_it(
    spark, store, tmp_path
):
    plans.compact_store_versions(spark, store, tmp_path, cleanup_ms=5)
    assert collect_sorted_rows(
        read_table(spark, tmp_path / "versions").drop("amount")
    ) == [
        ("a", 20, True, 1),
        ("a", 30, False, 0),
        ("kept", 5, True, 0),
        ("new", 25, False, 0),
    ]


def test_invalid_transfers_and_malformed_addresses_are_quarantined(
    spark, store, tmp_path
):
    plans.settle_transfers(spark, store, tmp_path / "settled")
    invalid_transfers = read_table(spark, tmp_path / "settled/quarantine").select(
        "transfer_id", "reason"
    )
    assert collect_sorted_rows(invalid_transfers) == [
        (3, "SAME_ACCOUNT"),
        (4, "MISSING_KEY"),
        (5, "MISSING_AMOUNT"),
        (6, "UNUSABLE_AMOUNT"),
    ]
    plans.parse_client_addresses(spark, store, tmp_path / "parsed")
    malformed_addresses = read_table(spark, tmp_path / "parsed/quarantine").select(
        "transfer_id", "problem"
    )
    assert collect_sorted_rows(malformed_addresses) == [(2, "NOT_TWO_PARTS")]


def test_unbalanced_settlement_fails_without_writing_output(
    spark, store, tmp_path, monkeypatch
):
    original_postings = transfers.postings
    monkeypatch.setattr(
        transfers, "postings", lambda df: original_postings(df).filter("side = 'DEBIT'")
    )
    with pytest.raises(transfers.BalanceConservationError, match="-1.25"):
        plans.settle_transfers(spark, store, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_replaying_transfer_requests_matches_settled_balances(spark, store, tmp_path):
    plans.transfers_to_requests(spark, store, tmp_path)
    data = {"requests": tmp_path / "requests", "balances": f"{store}/balances.parquet"}
    assert (
        read_table(spark, data["requests"]).schema
        == load(spark, data, "requests").schema
    )
    replayed = plans.replay_transaction_log(spark, data).select("account_key", "amount")
    settled = plans.settle_transfers(spark, store).selectExpr(
        "account_key", "double(closing)"
    )
    assert collect_sorted_rows(replayed) == collect_sorted_rows(settled)


def test_transfers_to_requests_matches_brute_force(sliced_spark, awkward):
    balances = {
        row[0]: row[1] or 0.0
        for row in collect_sorted_rows(pq.read_table(f"{awkward}/balances.parquet"))
    }
    transfer_rows = sorted(
        collect_sorted_rows(pq.read_table(f"{awkward}/transfers.parquet")),
        key=lambda row: row[1::-1],
    )
    expected = []
    for transfer_id, _, address, source, target, amount in transfer_rows:
        if (
            None not in (source, target, amount)
            and source != target
            and abs(amount) <= 1e15
        ):
            uid = sum(row[2] == address for row in expected)
            amounts = (
                balances.get(source, 0.0) - amount,
                balances.get(target, 0.0) + amount,
            )
            expected.append(
                (transfer_id, "READ", address, uid, source, target, None, None)
            )
            expected.append(
                (transfer_id, "COMMIT", address, uid + 1, source, target, *amounts)
            )

    requests = plans.transfers_to_requests(sliced_spark, awkward)
    assert_same_rows(
        collect_sorted_rows(requests.drop("request_uid", "transaction_id")), expected
    )
    count_exprs = (
        "count(DISTINCT transaction_id)",
        "count(DISTINCT transaction_id, transfer_id)",
    )
    counts = requests.selectExpr("count(DISTINCT request_uid)", *count_exprs).first()
    assert counts == (len(expected), len(expected) / 2, len(expected) / 2)

"""Test the output tables of full replays, hourly incremental replays and backfills."""

from functools import partialmethod
from random import Random

import pytest

from commitloom import plans
from commitloom.plans.late_requests import apply_corrections
from commitloom.sources.balance_store import BalanceStore
from commitloom.sources.keyed import KeyedTable
from commitloom.sources.steps import read_steps
from commitloom.sources.tables import read_table
from tests.building import balance, commit, deliver, read, request, write_tables
from tests.comparing import collect_sorted_rows

HOUR_MS = 3_600_000
OPENING_BALANCES = [balance("alice", 100, 1), balance("bob", 50, 1)]


def test_replay_publishes_tables_idempotently(spark, tmp_path):
    log = [
        read(1, 10, "slow", "bob", "alice", "nobody"),
        read(2, 11, "fast", "other") | {"request_uid": ""},
        commit(3, 12, "fast", alice=75, bob=75),
        commit(4, 13, "slow", alice=50, bob=100) | {"response_host": "a.invalid"},
        request(5, 14, "odd", request_type="READ"),
    ]
    data = write_tables(tmp_path, requests=log * 2, balances=OPENING_BALANCES)
    output = tmp_path / "out"
    for _ in range(2):
        closing_balances = plans.replay_transaction_log(spark, data, output)

    assert collect_sorted_rows(closing_balances) == [
        ("alice", 75, 12, 1),
        ("bob", 75, 12, 1),
    ]
    verdicts = read_table(spark, output / "verdicts").select("seq", "status")
    assert collect_sorted_rows(verdicts) == [(3, 200), (4, 412)]
    quarantine = read_table(spark, output / "quarantine").select("seq", "reason")
    assert collect_sorted_rows(quarantine) == [(5, "READ_WITHOUT_PAYLOAD")]
    responses = read_table(spark, output / "responses").select(
        "destination", "status", "entries.amount"
    )
    assert responses.collect() == [
        ("a.invalid:1", 412, [50, 100]),
        ("caller.invalid:1", 0, [50, 100, 0]),
        ("caller.invalid:1", 200, [75, 75]),
    ]
    assert plans.audit_balances(spark, {"balances": output / "balances"}).first() == (
        150,
        2,
        0,
        0,
    )


def test_replay_rejects_store_with_duplicate_keys(spark, tmp_path):
    data = write_tables(
        tmp_path, requests=[], balances=[*OPENING_BALANCES, balance("bob", 1, 2)]
    )
    with pytest.raises(ValueError, match="'bob'"):
        plans.replay_transaction_log(spark, data, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_concurrent_transfers_with_retries_conserve_total_balance(
    sliced_spark, tmp_path
):
    rng, log, store = Random(6), [], {}
    pending = [
        (*rng.sample(range(100), 2), rng.randrange(10_000) / 100) for _ in range(500)
    ]
    attempts = {}
    while pending:
        now, transfer = len(log) + 1, rng.choice(pending[:25])
        keys = [f"user{account}" for account in transfer[:2]]
        current = [store.get(key, (0.0, None)) for key in keys]
        if transfer not in attempts:
            attempts[transfer] = f"t{now}", current
            log.append(read(now, now, f"t{now}", *keys))
            continue
        transaction_id, snapshot = attempts.pop(transfer)
        amounts = dict(
            zip(keys, (snapshot[0][0] - transfer[2], snapshot[1][0] + transfer[2]))
        )
        log.append(commit(now, now, transaction_id, **amounts))
        if snapshot == current:
            store |= {key: (amount, now) for key, amount in amounts.items()}
            pending.remove(transfer)

    data = write_tables(tmp_path, requests=log, balances=[])
    check = plans.check_conservation(sliced_spark, data).first()
    assert (check.conserved, check.n_committed, check.n_keys) == (True, 500, len(store))
    assert len(log) > 2 * 500


def test_hourly_replay_resumes_idempotently_and_includes_late_requests(spark, tmp_path):
    data = write_tables(tmp_path, balances=OPENING_BALANCES)
    output = tmp_path / "out"
    first_hour = [
        read(1, 5, "spans", "alice"),
        read(2, 6, "t", "x"),
        commit(3, 7, "t", alice=1),
    ]
    deliver(tmp_path, "requests", [*first_hour, commit(4, 2 * HOUR_MS, "spans", bob=2)])
    plans.replay_hour(spark, data, output, 0)

    summaries = collect_sorted_rows(plans.replay_hourly_increments(spark, data, output))
    assert summaries == [(0, 3, 1, 0, 1, 2), (2 * HOUR_MS, 1, 0, 1, 0, 2)]
    assert len(list((output / "verdicts/step=0").iterdir())) == 1
    assert (
        collect_sorted_rows(plans.replay_hour(spark, data, output, 0)) == summaries[:1]
    )

    deliver(
        tmp_path,
        "requests",
        [read(5, 2 * HOUR_MS, "u", "x"), commit(6, 2 * HOUR_MS, "u", carol=3)],
    )
    summaries = collect_sorted_rows(plans.replay_hourly_increments(spark, data, output))
    assert summaries[1] == (2 * HOUR_MS, 3, 1, 1, 1, 3)
    verdicts = read_steps(spark, output / "verdicts").select("seq", "reason")
    assert collect_sorted_rows(verdicts) == [(3, "OK"), (4, "STALE_READ"), (6, "OK")]
    stored = (
        BalanceStore(spark, f"{output}/balances")
        .read()
        .select("account_key", "amount", "n_writes")
    )
    assert collect_sorted_rows(stored) == [
        ("alice", 1, 1),
        ("bob", 50, 0),
        ("carol", 3, 1),
    ]


def test_late_arriving_hour_updates_store_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        KeyedTable, "__init__", partialmethod(KeyedTable.__init__, compact_after=2)
    )
    data = write_tables(tmp_path, balances=[])
    output = tmp_path / "out"
    for hours in [(1, 2, 3), (0,)]:
        log = [read(2 * n, HOUR_MS * n, f"t{n}", "k") for n in hours]
        log += [
            commit(2 * n + 1, HOUR_MS * n + 9, f"t{n}", **{f"k{n}": n}) for n in hours
        ]
        deliver(tmp_path, "requests", log + [read(-1, 5, "t3", "k0")] * (0 in hours))
        summaries = plans.replay_hourly_increments(spark, data, output)

    stored = collect_sorted_rows(BalanceStore(spark, f"{output}/balances").read())
    assert stored == collect_sorted_rows(plans.replay_transaction_log(spark, data))
    assert [row[0] for row in stored] == ["k0", "k1", "k2"]
    assert max(row.store_rows for row in summaries.collect()) == 3
    verdicts = read_steps(spark, output / "verdicts")
    assert collect_sorted_rows(verdicts) == collect_sorted_rows(
        plans.commit_verdicts(spark, data)
    )


def test_backfill_inserts_deletes_and_reverts_to_older_version(spark, tmp_path):
    on_time = [read(1, 10, "t", "k"), commit(2, 60_000, "t", alice=1, carol=2)]
    late = [read(3, 20, "late", "k"), commit(4, 30, "late", k=3)]
    data = write_tables(tmp_path, requests=on_time + late, balances=OPENING_BALANCES)
    corrections = plans.backfill_late_requests(spark, data, tmp_path)

    assert collect_sorted_rows(corrections) == [
        ("alice", "UPDATE", 1, 60_000, 100, 1),
        ("carol", "DELETE", 2, 60_000, None, None),
        ("k", "INSERT", None, None, 3, 30),
    ]
    expected = [("alice", 100, 1_000), ("bob", 50, 1_000), ("k", 3, 30_000)]
    assert collect_sorted_rows(read_table(spark, tmp_path / "balances")) == expected
    assert (
        collect_sorted_rows(apply_corrections(corrections, f"{tmp_path}/balances"))
        == expected
    )
    assert plans.backfill_late_requests(
        spark, data, stream_store=f"{tmp_path}/balances"
    ).isEmpty()

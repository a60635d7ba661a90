"""Test request normalization, routing, grouping by transaction and validation."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from commitloom import plans
from commitloom.sources.tables import read_table
from tests.building import balance, commit, read, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def log(awkward) -> dict[int, dict]:
    table = pq.read_table(f"{awkward}/requests.parquet")
    return {
        row["seq"]: row
        for row in table.append_column("us", table["ts"].cast("int64")).to_pylist()
    }


def destination(row):
    return f"{row['response_host'] or ''}:{row['response_port'] or 0}"


def entries(row):
    reads = [{"account_key": key, "amount": 0.0} for key in row["read_keys"] or []]
    payload = {"READ": reads, "COMMIT": row["writes"]}.get(row["request_type"]) or []
    valid = [
        (pos, e)
        for pos, e in enumerate(payload, 1)
        if e and e["account_key"] is not None
    ]
    return [(pos, e["account_key"], e["amount"] or 0.0) for pos, e in valid] or [
        (0, None, None)
    ]


def assert_ids_preserved_or_generated(result, log):
    ids_by_seq = defaultdict(set)
    for seq, transaction_id in result.select("seq", "transaction_id").collect():
        ids_by_seq[seq].add(transaction_id)
    used_ids = {row["transaction_id"] for row in log.values()} | {None, ""}
    for seq, (transaction_id,) in ids_by_seq.items():
        if log[seq]["transaction_id"]:
            assert transaction_id == log[seq]["transaction_id"]
        else:
            assert transaction_id not in used_ids
            used_ids.add(transaction_id)


def test_normalize_matches_brute_force(spark, awkward, log):
    normalized = plans.normalize_requests(spark, awkward)
    expected = [
        (
            seq,
            pos,
            not row["transaction_id"],
            kind,
            row["us"] // 1000,
            destination(row),
            *entry,
        )
        for seq, row in log.items()
        for kind in [
            (
                row["request_type"]
                if row["request_type"] in ("READ", "COMMIT")
                else "UNKNOWN"
            )
        ]
        for pos, *entry in entries(row)
    ]
    assert_same_rows(collect_sorted_rows(normalized.drop("transaction_id")), expected)
    assert_ids_preserved_or_generated(normalized, log)
    assert_same_rows(
        collect_sorted_rows(plans.normalize_requests(spark, awkward)),
        collect_sorted_rows(normalized),
    )


def test_routes_each_request_unchanged_to_exactly_one_table(spark, awkward, tmp_path):
    plans.route_requests(spark, awkward, tmp_path)
    routed = [
        repr(row)
        for table in ("lookup", "direct", "quarantine")
        for row in read_table(spark, tmp_path / table).drop("problem").collect()
    ]
    input_rows = spark.read.parquet(f"{awkward}/requests.parquet").collect()
    assert sorted(routed) == sorted(set(map(repr, input_rows)))


def test_requests_are_grouped_by_transaction_and_sorted_by_time(spark, tmp_path):
    requests = [commit(1, 9, "t"), read(2, 5, "u"), read(3, 8, "t"), read(4, 2, "t")]
    requests += [
        commit(5, 6, "u"),
        read(6, 10, "t"),
        commit(7, 11, "t"),
        read(8, 12, "t"),
    ]
    plans.gather_transactions(
        spark, write_tables(tmp_path, requests=requests), tmp_path
    )
    stored = read_table(spark, tmp_path / "transactions").select("commit_seq", "seq")
    assert stored.collect() == [(1, 4), (1, 3), (1, 1), (5, 2), (5, 5), (7, 6), (7, 7)]


def test_merged_log_can_be_validated(spark, tmp_path):
    requests = [read(1, 10, "t", "k"), read(2, 10, "u", "k")]
    requests += [commit(3, 11, "t", k=1), commit(4, 12, "u", k=2)]
    data = write_tables(tmp_path, requests=requests, balances=[balance("k", 0, 5)])
    plans.merge_resolved_requests(spark, data, tmp_path)
    verdicts = plans.versioned_verdicts(
        spark, {"resolved_requests": tmp_path / "resolved_requests"}
    )
    assert collect_sorted_rows(verdicts.select("seq", "reason")) == [
        (3, "OK"),
        (4, "STALE_READ"),
    ]

"""The parallel validator returns the same verdicts as a serial reference implementation."""

from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from commitloom.operators.sweep import sweep_slice
from commitloom.operators.validator import validate_requests, validate_resolved_requests
from tests.building import commit, make_dataframe, read, request

ABSENT_STAMP = -(2**63)


def collect_reasons(decisions) -> dict[int, str]:
    verdicts = decisions.verdicts().collect()
    assert len({row.seq for row in verdicts}) == len(verdicts)
    assert all(row.status == (200 if row.reason == "OK" else 412) for row in verdicts)
    return {row.seq: row.reason for row in verdicts}


def serial_validation_reasons(
    log: list[dict], versioned: bool = False
) -> dict[int, str]:
    """Validate requests serially and return each commit's verdict reason, keyed by seq."""
    open_reads = defaultdict(list)
    last_write = {}
    reasons = {}
    for row in sorted(
        log, key=lambda row: (0 if versioned else row["ts"] // 1000, row["seq"])
    ):
        ms = row["ts"] // 1000
        if row["request_type"] == "READ":
            entries = (
                row["kvs"] if versioned else [(key, 0, ms) for key in row["read_keys"]]
            )
            open_reads[row["transaction_id"]] += [
                (key, read_ts) for key, _, read_ts in entries
            ]
            continue
        reads = open_reads.pop(row["transaction_id"], [])
        write_keys = [entry[0] for entry in row["kvs" if versioned else "writes"]]
        ts_pairs = [
            (last_write[key], read_ts) for key, read_ts in reads if key in last_write
        ]
        if not reads:
            reasons[row["seq"]] = "NO_READ"
        elif any(
            write_ts != read_ts if versioned else write_ts >= read_ts
            for write_ts, read_ts in ts_pairs
        ):
            reasons[row["seq"]] = "STALE_READ"
        elif any(last_write[key] >= ms for key in write_keys if key in last_write):
            reasons[row["seq"]] = "WRITE_CONFLICT"
        else:
            reasons[row["seq"]] = "OK"
            last_write.update(dict.fromkeys(write_keys, ms))
    return reasons


def resolved_read(seq, ms, transaction_id, **stamps):
    kvs = [(key, 0.0, stamp) for key, stamp in stamps.items()]
    return request(seq, ms, transaction_id, request_type="READ", kvs=kvs)


def resolved_commit(seq, ms, transaction_id, *keys):
    return request(
        seq, ms, transaction_id, request_type="COMMIT", kvs=[(k, 1.0, 0) for k in keys]
    )


VALIDATION_CASES = {
    "a read of an absent key may be committed": (
        [read(1, 0, "t", "k"), commit(2, 1, "t", k=1)],
        {2: "OK"},
    ),
    "of two commits in one millisecond the first wins": (
        [
            read(1, 0, "t", "k"),
            read(2, 0, "u", "k"),
            commit(3, 1.9, "t", k=1),
            commit(4, 1.1, "u", k=2),
        ],
        {3: "OK", 4: "STALE_READ"},
    ),
    "a write to keys that were never read spoils other reads": (
        [
            read(1, 0, "t", "a", "b"),
            read(2, 1, "u", "c"),
            commit(3, 2, "u", a=75),
            commit(4, 3, "t", b=1),
        ],
        {3: "OK", 4: "STALE_READ"},
    ),
    "one key is not written twice in a millisecond": (
        [
            read(1, 0, "t", "a"),
            read(2, 0, "u", "b"),
            commit(3, 5, "t", k=1),
            commit(4, 5, "u", k=2),
        ],
        {3: "OK", 4: "WRITE_CONFLICT"},
    ),
    "a commit needs a key read under its own id since that id's last commit": (
        [
            read(1, 0, "t", "k"),
            read(2, 0, "u", None),
            read(3, 0, "", "k"),
            commit(4, 1, "t"),
            commit(5, 2, "t", k=1),
            commit(6, 3, "u", k=1),
            commit(7, 4, ""),
        ],
        {4: "OK", 5: "NO_READ", 6: "NO_READ", 7: "NO_READ"},
    ),
    "times before 1970 are rounded down": (
        [
            read(1, -2, "t", "k"),
            commit(2, -0.9, "t", k=1),
            read(3, 0.5, "u", "k"),
            commit(4, 1, "u"),
        ],
        {2: "OK", 4: "OK"},
    ),
}


@pytest.mark.parametrize("rule", VALIDATION_CASES)
def test_validation_rule(spark, rule):
    log, expected = VALIDATION_CASES[rule]
    assert (
        collect_reasons(validate_requests(make_dataframe(spark, "requests", log)))
        == expected
    )


def test_versioned_validation_rules(spark):
    log = [
        resolved_read(1, 0, "first", k=ABSENT_STAMP),
        resolved_commit(2, 10, "first", "k"),
        resolved_read(3, 11, "lagging", k=ABSENT_STAMP),
        resolved_commit(4, 12, "lagging", "k"),
        resolved_read(5, 8, "overtaken", k=10),
        resolved_commit(6, 9, "overtaken", "k"),
        resolved_read(7, 13, "stored null", k=0),
        resolved_commit(8, 14, "stored null", "k"),
        resolved_read(9, 15, "saw a rejected write", k=12),
        resolved_commit(10, 16, "saw a rejected write", "k"),
        resolved_read(11, 17, "current", k=10),
        resolved_commit(12, 18, "current", "k"),
    ]
    assert collect_reasons(
        validate_resolved_requests(make_dataframe(spark, "resolved_requests", log))
    ) == {
        2: "OK",
        4: "STALE_READ",
        6: "WRITE_CONFLICT",
        8: "NO_READ",
        10: "STALE_READ",
        12: "OK",
    }


@pytest.mark.parametrize(("n_keys", "longest_ms"), [(3, 10), (40, 150)])
def test_high_contention_log_matches_serial_validation(
    sliced_spark, n_keys, longest_ms
):
    rng, log = Random(n_keys), []
    for index in range(400):
        keys = [f"k{rng.randrange(n_keys)}" for _ in range(3)]
        ms = rng.randrange(600)
        log.append(
            read(2 * index, ms - rng.randrange(longest_ms), f"t{index}", *keys[:2])
        )
        log.append(
            commit(2 * index + 1, ms, f"t{index}", **dict.fromkeys(keys[1:], 1.0))
        )
    assert collect_reasons(
        validate_requests(make_dataframe(sliced_spark, "requests", log))
    ) == serial_validation_reasons(log)


@pytest.mark.parametrize("period", [2, 5])
def test_hot_key_conflict_chain_converges_in_few_iterations(
    sliced_spark, caplog, period
):
    log = []
    for index in range(1_500):
        log.append(read(2 * index, 10 * index, f"t{index}", "hot", f"partner {index}"))
        log.append(commit(2 * index + 1, 10 * (index + period) - 5, f"t{index}", hot=1))
    with caplog.at_level("INFO", "commitloom.operators.fixpoint"):
        actual = collect_reasons(
            validate_requests(make_dataframe(sliced_spark, "requests", log))
        )
    assert actual == {
        2 * n + 1: "STALE_READ" if n % period else "OK" for n in range(1_500)
    }
    assert caplog.messages[0] == "Deciding 30 of 30 slices"
    assert len(caplog.messages) <= 4


def test_conflict_chain_on_overlapping_keys_scales_linearly(sliced_spark, caplog):
    rng, log = Random(1), []
    for index in range(800):
        keys = rng.sample("abc", 2)
        log.append(read(2 * index, index, f"t{index}", *keys))
        log.append(
            commit(2 * index + 1, index + 11, f"t{index}", **dict.fromkeys(keys, 1.0))
        )
    with caplog.at_level("INFO", "commitloom.operators.fixpoint"):
        actual = collect_reasons(
            validate_requests(make_dataframe(sliced_spark, "requests", log))
        )
    assert actual == serial_validation_reasons(log)
    n_slices, *reprocessed_counts = (record.args[0] for record in caplog.records)
    assert n_slices >= 16 and sum(reprocessed_counts[3:]) <= 3 * n_slices


def test_conflict_chain_propagates_across_keys(sliced_spark):
    log = []
    for index in range(101):
        log.append(read(2 * index, 0, f"t{index}", f"k{index}"))
        log.append(commit(2 * index + 1, index, f"t{index}", **{f"k{index + 1}": 1}))
    actual = collect_reasons(
        validate_requests(make_dataframe(sliced_spark, "requests", log))
    )
    assert actual == {2 * n + 1: "STALE_READ" if n % 2 else "OK" for n in range(101)}


@pytest.mark.parametrize(
    ("rival_key", "expected"), [("k123", "STALE_READ"), ("other", "OK")]
)
def test_commit_with_read_set_larger_than_slice(sliced_spark, rival_key, expected):
    log = [read(index, 0, "wide", f"k{index}") for index in range(400)] + [
        read(1000, 1, "rival", "x"),
        read(1001, 1, "follower", "target"),
        commit(1002, 2, "rival", **{rival_key: 1}),
        commit(1003, 3, "wide", target=1),
        commit(1004, 4, "follower"),
    ]
    actual = collect_reasons(
        validate_requests(make_dataframe(sliced_spark, "requests", log))
    )
    assert actual == serial_validation_reasons(log)
    assert actual[1003] == expected


@pytest.mark.parametrize("lost_reads", [0, 3])
def test_lagging_store_log_matches_serial_validation(sliced_spark, lost_reads):
    """Dropping a read rejects its commit, but later reads still reference that commit's version."""
    rng = Random(lost_reads)
    log = []
    versions = defaultdict(lambda: [ABSENT_STAMP])
    for index in range(1, 300):
        keys = rng.sample(["hot"] * 4 + [f"k{n}" for n in range(30)], 2)
        read_stamps = {
            key: rng.choice(versions[key][-2:] + versions[key][-1:] * 8) for key in keys
        }
        log.append(resolved_read(2 * index, index, f"t{index}", **read_stamps))
        log.append(resolved_commit(2 * index + 1, index, f"t{index}", *keys))
        if all(versions[key][-1] == stamp for key, stamp in read_stamps.items()):
            for key in read_stamps:
                versions[key].append(index)
    for row in rng.sample(log[::2], lost_reads):
        log.remove(row)
    actual = collect_reasons(
        validate_resolved_requests(
            make_dataframe(sliced_spark, "resolved_requests", log)
        )
    )
    assert actual == serial_validation_reasons(log, versioned=True)


KEY_SETS = st.sets(st.sampled_from("abcd"), max_size=3)
TRANSACTIONS = st.tuples(
    st.integers(0, 8), st.integers(0, 4), KEY_SETS, KEY_SETS.filter(bool)
)


@settings(deadline=None, database=None)
@given(st.lists(TRANSACTIONS, min_size=1, max_size=12))
def test_single_slice_matches_serial_validation(transactions):
    log, accesses = [], []
    for index, (ms, duration, reads, writes) in enumerate(transactions):
        seq = 2 * index + 1
        log.append(read(seq - 1, ms - duration, f"t{index}", *reads))
        log.append(commit(seq, ms, f"t{index}", **dict.fromkeys(writes, 1.0)))
        accesses += [
            {
                "slice": 0,
                "turn": ms,
                "seq": seq,
                "commit_ms": ms,
                "account_key": key,
                "newest_ok": ms - duration - 1 if key in reads else None,
                "writes_if": key in writes or None,
            }
            for key in reads | writes
        ]
    int_columns = (
        "slice",
        "turn",
        "seq",
        "commit_ms",
        "oldest_ok",
        "newest_ok",
        "assumed",
    )
    schema = dict.fromkeys(int_columns, pa.int64()) | {
        "account_key": pa.string(),
        "writes_if": pa.bool_(),
    }
    result_rows = sweep_slice(
        pa.Table.from_pylist(accesses, pa.schema(schema))
    ).to_pylist()
    rejected = {
        seq: reason
        for seq, reason in serial_validation_reasons(log).items()
        if reason != "OK"
    }
    assert {row["seq"]: row["reason"] for row in result_rows if row["seq"]} == rejected

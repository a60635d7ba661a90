"""Randomly generated test tables that cover the edge cases in a few hundred rows.

The data is skewed: one key, one transaction ID, one request UID and one duplicated row each make
up a large share of their table. Timestamps cluster on exact timeout and hour boundaries, and
amounts include NaN and infinities.
"""

import math
from random import Random

from tests.building import commit, read

START_US = 1_741_561_200_000_000
MIN_LONG = -(2**63)

KEYS = ["hot"] * 8 + ["a", "A", "a ", "", "é", "é", "🙂", 'o\'b,"x"', "Ａ", "k1", "k2"]
AMOUNTS = [
    1.5,
    1.5,
    -2.25,
    0.1 + 0.2,
    0.0,
    -0.0,
    100.0,
    0.0000005,
    -0.0000015,
    1e15,
    None,
]
INVALID_AMOUNTS = [math.nan, math.inf, -math.inf, 2e15]
HOSTS = ["gateway", "gateway", "Gateway", "app", "", None]
ADDRESSES = ["gateway:1"] * 6 + [
    "h:065535",
    "h:65536",
    "h:0",
    "h: 1",
    "h:1\n",
    "h:+1",
    "h:١",
    f"h:{'0' * 30}7",
    f"h:{'9' * 30}",
    "h:",
    ":1",
    "h",
    "a:b:1",
    "",
    None,
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    calls, responses = _calls_and_responses(rng)
    return {
        "requests": _with_duplicates(rng, _requests(rng)),
        "resolved_requests": _with_duplicates(rng, _resolved_requests(rng)),
        "balances": _balances(rng),
        "store_writes": _with_duplicates(rng, _store_writes(rng)),
        "transfers": _transfers(rng),
        "client_calls": _with_duplicates(rng, calls),
        "responses": _with_duplicates(rng, responses),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Insert immediate and delayed duplicates, with one row making up about a third of the log."""
    log = list(rows)
    for row in rng.sample(rows, len(rows) // 10) + [rows[len(rows) // 3]] * (
        len(rows) // 2
    ):
        log.insert(min(log.index(row) + rng.choice([1, 1, 200]), len(log)), row)
    return log


def _positions(count: int) -> range:
    return range(-5 * 2**40, (count - 5) * 2**40, 2**40)


def _times_us(rng: Random, count: int) -> list[int]:
    """Generate mostly increasing timestamps with many ties, some exactly or just over 20 s late."""
    increments_ms = [0] * 40 + [1] * 40 + [7] * 10 + [5_000, 20_000, 20_000, 60_000]
    clock_ms, timestamps = 0, []
    for index in range(count):
        clock_ms += (
            3_600_000
            if index in (count // 2, 5 * count // 6)
            else rng.choice(increments_ms)
        )
        delay_ms = rng.choice([0] * 25 + [1, 3, 20_000, 20_000, 20_001, 100_000])
        timestamps.append(
            START_US + (clock_ms - delay_ms) * 1000 + rng.choice([0, 999])
        )
    return timestamps


def _keys(rng: Random) -> list[str | None]:
    pool = KEYS + [None] + [f"rare{rng.randrange(60)}" for _ in range(6)]
    return rng.choices(pool, k=rng.choice([0, 1, 1, 2, 2, 2, 4]))


def _amount(rng: Random) -> float | None:
    return rng.choice(AMOUNTS * 3 + INVALID_AMOUNTS)


def _entries(rng: Random) -> list[tuple | None] | None:
    entries = [(key, _amount(rng)) for key in _keys(rng)]
    return rng.choice([entries] * 10 + [[None, *entries], None])


def _request_type(rng: Random) -> str | None:
    return rng.choice(["READ"] * 18 + ["COMMIT"] * 12 + ["UNKNOWN", "read", None])


def _requests(rng: Random) -> list[dict]:
    rows = []
    for index, (seq, ts) in enumerate(zip(_positions(400), _times_us(rng, 400))):
        request_type = _request_type(rng)
        txn_ids = (
            ["busy"] * 5 + [f"t{index // 8}"] * 6 + [f"t{rng.randrange(50)}", "", None]
        )
        payload_matches_type = rng.random() < 0.95
        rows.append(
            {
                "seq": seq,
                "ts": ts,
                "uid": rng.choice([index // 10, index // 7, None, -1]),
                "request_uid": rng.choice(
                    [f"u{index}"] * 6 + [f"u{index - 1}", "u", " ", "", None]
                ),
                "response_host": rng.choice(HOSTS),
                "response_port": rng.choice([1, 1, 2, None]),
                "transaction_id": rng.choice(
                    txn_ids + ["monitor"] * 2 * (request_type == "READ")
                ),
                "request_type": request_type,
                "read_keys": (
                    _keys(rng)
                    if (request_type == "READ") == payload_matches_type
                    else None
                ),
                "writes": (
                    _entries(rng)
                    if request_type != "READ" or not payload_matches_type
                    else None
                ),
            }
        )
    seq, start_ms = rows[-1]["seq"], START_US // 1000
    return [
        *rows,
        read(seq + 1, start_ms, "hours late", "new"),
        commit(seq + 2, start_ms, "hours late", new=1),
    ]


def _resolved_requests(rng: Random) -> list[dict]:
    rows, stamps_by_key = [], {}
    for index, (seq, ts) in enumerate(zip(_positions(300), _times_us(rng, 300))):
        request_type, kvs = _request_type(rng), []
        for key in _keys(rng):
            stamps = stamps_by_key.setdefault(key, [MIN_LONG])
            kvs.append(
                (
                    key,
                    1.0,
                    rng.choice(stamps[:2] * 2 + stamps[-2:] * 2 + [0, None, 2**63 - 1]),
                )
            )
            if request_type == "COMMIT":
                stamps.append(ts // 1000)
        rows.append(
            {
                "seq": seq,
                "ts": ts,
                "transaction_id": rng.choice(
                    ["busy", "", f"t{index // 6}", f"t{index // 6}"]
                ),
                "request_type": request_type,
                "kvs": rng.choice([kvs] * 15 + [[*kvs, None], None]),
            }
        )
    return rows + _torn_reads(rows[-1]["seq"], rows[-1]["ts"])


def _torn_reads(last_seq: int, ts: int) -> list[dict]:
    """Build a commit of three keys, and readers that see one of its writes but miss others."""
    new_stamp, old_stamp = ts // 1000, MIN_LONG
    requests = [
        ("writer", "READ", [("x", old_stamp)]),
        ("writer", "COMMIT", [("x", 0), ("y", 0), ("z", 0), (None, 0)]),
        (
            "stopped",
            "READ",
            [
                ("x", new_stamp),
                ("x", old_stamp),
                ("y", None),
                ("z", new_stamp + 1),
                (None, old_stamp),
            ],
        ),
        ("stopped", "COMMIT", []),
        (
            "never commits",
            "READ",
            [("x", new_stamp), ("x", new_stamp), ("y", old_stamp)],
        ),
    ]
    return [
        {
            "seq": seq,
            "ts": ts,
            "transaction_id": transaction_id,
            "request_type": request_type,
            "kvs": [(key, 1.0, stamp) for key, stamp in entries],
        }
        for seq, (transaction_id, request_type, entries) in enumerate(
            requests, last_seq + 1
        )
    ]


def _balances(rng: Random) -> list[dict]:
    write_times = [START_US - 10**9] * 4 + [
        START_US + 999,
        START_US + 10**11,
        0,
        -1_999,
        None,
    ]
    keys = sorted({*KEYS[:-2], "unused", *(f"rare{index}" for index in range(30))})
    return [
        {
            "account_key": key,
            "amount": _amount(rng),
            "write_time_us": rng.choice(write_times),
        }
        for key in keys
    ]


def _store_writes(rng: Random) -> list[dict]:
    rows = []
    for index, applied_at in enumerate(_times_us(rng, 150)):
        stamp = rng.choice([applied_at // 1000] * 20 + [START_US // 1000, 0, -1])
        transaction_id = rng.choice(
            [f"t{index}"] * 30 + [f"t{index - 3}", "busy", "busy", "", None]
        )
        rows += [
            {
                "applied_at": applied_at,
                "account_key": key,
                "amount": _amount(rng),
                "stamp": stamp,
                "transaction_id": transaction_id,
            }
            for key in _keys(rng)
            if key is not None
        ]
    return [
        {"write_id": write_id, **row}
        for write_id, row in zip(_positions(len(rows)), rows)
    ]


def _transfers(rng: Random) -> list[dict]:
    return [
        {
            "transfer_id": transfer_id,
            "requested_at": requested_at,
            "client_address": rng.choice(ADDRESSES),
            "source_key": rng.choice([*KEYS, None]),
            "target_key": rng.choice([*KEYS, None, "new"]),
            "amount": _amount(rng),
        }
        for transfer_id, requested_at in enumerate(_times_us(rng, 200))
    ]


def _calls_and_responses(rng: Random) -> tuple[list[dict], list[dict]]:
    calls, responses = [], []
    for index, (call_id, sent_at) in enumerate(
        zip(_positions(300), _times_us(rng, 300))
    ):
        request_type = rng.choice(["READ", "COMMIT"] * 10 + ["OTHER"])
        request_uid = rng.choice([f"u{index}"] * 5 + ["shared", "shared", ""])
        transaction_id = rng.choice([f"t{index // 2}"] * 12 + ["busy", "", None])
        calls.append(
            {
                "call_id": call_id,
                "sent_at": sent_at,
                "request_uid": request_uid,
                "transfer_id": rng.choice([index // 5] * 5 + [0, 0, 999, None]),
                "response_host": rng.choice(HOSTS),
                "response_port": rng.choice([1, 2, None]),
                "request_type": request_type,
                "transaction_id": transaction_id,
            }
        )
        for _ in range(rng.choice([0, 0, 1, 1, 1, 2, 3])):
            delay_us = rng.choice(
                [0, 1, 700, 700, 30_000, 4_000_000, 20_000_000, 20_000_001, -1]
            )
            responses.append(
                {
                    "received_at": sent_at + delay_us,
                    "request_uid": rng.choice([request_uid] * 12 + ["stray", None]),
                    "status": rng.choice(
                        [0] * 8 + [200] if request_type == "READ" else [200, 200, 412]
                    ),
                    "transaction_id": transaction_id,
                    "kvs": _entries(rng),
                }
            )
    rng.shuffle(responses)
    ids = _positions(len(responses))
    return calls, [
        {"response_id": response_id, **row} for response_id, row in zip(ids, responses)
    ]

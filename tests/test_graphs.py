"""Tests that graph operators match brute-force results, even on graphs too large for one task."""

from collections import defaultdict
from random import Random

import pytest

from commitloom.operators.graphs import connected_components, cyclic_components
from commitloom.plans import serialization_cycles, trace_tainted_accounts
from tests.building import balance, write_tables
from tests.comparing import sort_rows, collect_sorted_rows


def expected_strong_components(edges) -> set[frozenset]:
    reachable = defaultdict(set)
    for source, target in edges:
        reachable[source].add(target)
    for intermediate in list(reachable):
        for targets in reachable.values():
            if intermediate in targets:
                targets |= reachable[intermediate]
    components = (
        frozenset(b for b in reachable[a] if a in reachable.get(b, ()))
        for a in reachable
    )
    return set(filter(None, components))


def collect_components(components_df) -> set[frozenset]:
    components = defaultdict(set)
    rows = components_df.collect()
    for row in rows:
        components[row.component].add(row.node)
    assert sum(map(len, components.values())) == len(rows)
    return set(map(frozenset, components.values()))


def test_connected_components_of_path_star_and_random_edges(sliced_spark):
    rng = Random(3)
    edges = [(f"path{n}", f"path{n + 1}") for n in range(120)]
    edges += [("hub", f"leaf{n}") for n in range(60)]
    edges += [(f"n{rng.randrange(50)}", f"m{rng.randrange(50)}") for _ in range(40)]
    components_df = connected_components(
        sliced_spark.createDataFrame(edges, "source STRING, target STRING")
    )
    assert collect_components(components_df) == expected_strong_components(
        edges + [edge[::-1] for edge in edges]
    )


def long_ring_behind_small_cycles():
    """Return the edges of a cycle too large for one task, plus smaller, separate upstream cycles."""
    cycle_edges = [(n, (n + 1) % 130) for n in range(130)]
    return cycle_edges + [
        (200, 201),
        (201, 200),
        (201, 5),
        (300, 302),
        (302, 301),
        (301, 300),
        (300, 200),
    ]


def nearly_ordered():
    rng = Random(4)
    return [
        (n, n + rng.choice([-3, -1, 1, 1, 2, 2, 5, 9])) for n in [*range(10, 100)] * 2
    ]


def long_path_to_the_least_node():
    return [(n, n + 1) for n in range(1, 130)] + [(130, 0)]


def descending_path():
    return [(n + 1, n) for n in range(130)]


def random_graph_with_acyclic_roots():
    rng = Random(5)
    edges = [tuple(rng.sample(range(5, 120), 2)) for _ in range(220)]
    return edges + [(rng.randrange(5, 120), sink) for sink in [*range(5)] * 4]


GRAPHS = [
    long_ring_behind_small_cycles,
    nearly_ordered,
    long_path_to_the_least_node,
    descending_path,
    random_graph_with_acyclic_roots,
]


@pytest.mark.parametrize("graph", GRAPHS)
def test_cyclic_components(sliced_spark, graph):
    components_df = cyclic_components(
        sliced_spark.createDataFrame(graph(), "source LONG, target LONG")
    )
    assert collect_components(components_df) == expected_strong_components(graph())


def test_single_stale_read_with_hot_key_creates_no_cycle(sliced_spark, tmp_path):
    writes = [
        {
            "write_id": n,
            "applied_at": 0,
            "account_key": "hot" if n else "cold",
            "amount": n + 1,
        }
        | {"stamp": n + 2, "transaction_id": f"t{n:03d}"}
        for n in range(201)
    ]
    stale_response = {
        "response_id": 1,
        "received_at": 10**6,
        "status": 0,
        "transaction_id": "t200",
    }
    data_dir = write_tables(
        tmp_path,
        store_writes=writes,
        responses=[stale_response | {"kvs": [("cold", 0.0)]}],
        balances=[balance("cold", 0, 1)],
    )
    assert serialization_cycles(sliced_spark, data_dir).isEmpty()


def test_taint_propagates_through_long_chain_only_forward_in_time(
    sliced_spark, tmp_path
):
    write_specs = [
        ("k0", 10, None),
        ("k0", 10, "same stamp"),
        ("spared", 10, "same stamp"),
    ]
    write_specs += [("k5", 3, "earlier"), ("also spared", 3, "earlier")]
    write_specs += [
        (f"k{n + offset}", 11 + n, f"t{n}") for n in range(100) for offset in (0, 1)
    ]
    writes = [
        {
            "write_id": n,
            "applied_at": 0,
            "account_key": key,
            "stamp": stamp,
            "transaction_id": txn_id,
        }
        for n, (key, stamp, txn_id) in enumerate(write_specs)
    ]
    tainted_df = trace_tainted_accounts(
        sliced_spark, write_tables(tmp_path, store_writes=writes)
    )
    assert collect_sorted_rows(tainted_df) == sort_rows(
        (f"k{n}", 10 + n, n == 0, int(n < 100)) for n in range(101)
    )

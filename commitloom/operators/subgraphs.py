"""Executor-side graph algorithms, each operating on a subgraph of bounded size."""

import heapq
import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PLACEMENT_PASSES = 10


def flood(rows: pa.Table) -> pa.Table:
    """Propagate seed labels through the graph, smallest first, subject to each edge's bounds."""
    edges = rows.filter(rows["label"].is_null())
    seeds = rows.filter(rows["label"].is_valid())
    nodes, source, target = _index_nodes(edges)
    out_edges = _Adjacency(len(nodes), source, np.arange(len(edges)))
    target = memoryview(target)
    below, at_least = (
        memoryview(edges[name].to_numpy()) for name in ("below", "at_least")
    )

    seed_nodes = pc.index_in(seeds["source"], nodes).to_numpy().tolist()
    labels = dict(zip(seed_nodes, seeds["label"].to_numpy().tolist()))
    heap = sorted((label, node) for node, label in labels.items())
    while heap:
        label, node = heapq.heappop(heap)
        if label > labels[node]:
            continue
        for edge in out_edges[node]:
            new_label = max(label, at_least[edge])
            neighbour = target[edge]
            if label < below[edge] and new_label < labels.get(neighbour, math.inf):
                labels[neighbour] = new_label
                heapq.heappush(heap, (new_label, neighbour))
    return pa.table(
        {
            "node": nodes.take(pa.array(list(labels), pa.int64())),
            "label": pa.array(list(labels.values()), pa.int64()),
            "origin": pa.repeat(rows["slice"][0], len(labels)),
        }
    )


def components(edges: pa.Table) -> pa.Table:
    """Label each node with a representative node of its connected component."""
    nodes, source, target = _index_nodes(edges)
    neighbours = _Adjacency(len(nodes), np.r_[source, target], np.r_[target, source])
    component = _label_reachable_nodes(range(len(nodes)), neighbours)
    return pa.table({"node": nodes, "component": nodes.take(component)})


def cycles(edges: pa.Table) -> pa.Table:
    """Label each node on a cycle with its strongly connected component (Kosaraju's algorithm)."""
    nodes, source, target = _index_nodes(edges)
    postorder = _dfs_postorder(_Adjacency(len(nodes), source, target))
    component = _label_reachable_nodes(
        reversed(postorder), _Adjacency(len(nodes), target, source)
    )
    on_cycle = np.bincount(component)[component] > 1
    return pa.table({"node": nodes, "component": nodes.take(component)}).filter(
        on_cycle
    )


def balanced_parts(graph: pa.Table) -> pa.Table:
    """Partition nodes into ``n_parts`` with a small edge cut and ``load`` within ``capacity``.

    Nodes are assigned in descending load order to the partition with the highest connecting edge
    weight, scaled by its remaining capacity (Nishimura and Ugander, "Restreaming graph
    partitioning", 2013).
    """
    nodes, source, target = _index_nodes(graph)
    n_parts = graph["n_parts"][0].as_py()
    capacity = graph["capacity"][0].as_py()
    load = np.bincount(source, graph["load"].to_numpy(), len(nodes))
    weights = np.zeros((len(nodes), len(nodes)))
    weights[source, target] = graph["weight"].to_numpy() * (source != target)
    weights += weights.T

    partition = np.full(len(nodes), n_parts)
    for _ in range(PLACEMENT_PASSES):
        free_capacity = np.full(n_parts, capacity)
        for node in np.lexsort((pc.rank(nodes).to_numpy(), -load)):
            affinity = np.bincount(partition, weights[node], n_parts + 1)[
                :n_parts
            ].round(6)
            partition[node] = np.lexsort(
                (
                    free_capacity,
                    affinity * free_capacity * (free_capacity >= load[node]),
                )
            )[-1]
            free_capacity[partition[node]] -= load[node]
    return pa.table({"node": nodes, "part": partition.astype(np.int32)})


class _Adjacency:
    """Per-node integer lists, such as neighbour indices, in compressed sparse row (CSR) format."""

    def __init__(self, n_nodes: int, node: np.ndarray, values: np.ndarray):
        self._values = memoryview(values[np.argsort(node)])
        self._starts = memoryview(
            np.r_[0, np.bincount(node, minlength=n_nodes).cumsum()]
        )

    def __len__(self) -> int:
        return len(self._starts) - 1

    def __getitem__(self, node: int) -> memoryview:
        return self._values[self._starts[node] : self._starts[node + 1]]


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct nodes, plus each edge's source and target as indices into them."""
    nodes = pc.unique(pa.chunked_array(edges["source"].chunks + edges["target"].chunks))
    source, target = (
        pc.index_in(edges[endpoint], nodes).to_numpy()
        for endpoint in ("source", "target")
    )
    return nodes, source, target


def _label_reachable_nodes(roots: Iterable[int], neighbours: _Adjacency) -> list[int]:
    """Label each node with the first root from which it is reachable."""
    labels = [-1] * len(neighbours)
    for root in roots:
        stack = [root]
        while stack:
            node = stack.pop()
            if labels[node] < 0:
                labels[node] = root
                stack.extend(neighbours[node])
    return labels


def _dfs_postorder(successors: _Adjacency) -> list[int]:
    """Return the nodes in depth-first postorder."""
    postorder, visited = [], [False] * len(successors)
    stack = [(node, False) for node in range(len(successors))]
    while stack:
        node, is_expanded = stack.pop()
        if is_expanded:
            postorder.append(node)
        elif not visited[node]:
            visited[node] = True
            stack.append((node, True))
            stack.extend((successor, False) for successor in successors[node])
    return postorder

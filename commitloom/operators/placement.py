"""Partition a weighted graph into shards of similar load with a small edge cut.

Nodes have a ``node`` and a ``load``; edges have a ``source``, a ``target`` and a ``weight``.
Only aggregates per shard, or per pair of shards, are collected to the driver.
"""

from collections import Counter
from itertools import accumulate, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitloom.functions.sql import exprs
from commitloom.operators import subgraphs
from commitloom.operators.graphs import with_endpoint_labels
from commitloom.operators.joins import lookup, with_shuffle_hint, union_by_name
from commitloom.operators.scan import running_sum, with_running_aggregates
from commitloom.operators.slices import apply_per_slice, slice_index_sql
from commitloom.sources.scratch import materialize

MAX_IMBALANCE = 1.04
# Number of heaviest nodes partitioned in a single task. The rest are too light to unbalance a shard.
MAX_DRIVER_NODES = 2_048
# Refinement continues while each iteration reduces the cut weight by at least this fraction.
MIN_GAIN = 0.02


def assign_node_shards(
    nodes: DataFrame, edges: DataFrame, n_shards: int, target_load: float
) -> DataFrame:
    """Assign each node a ``shard``, starting with the heaviest nodes.

    Light nodes are co-located with their neighbours while capacity allows, and otherwise go to
    underloaded shards.
    """
    heaviest = materialize(
        nodes.orderBy(F.desc("load"), "node").limit(MAX_DRIVER_NODES)
    )
    graph = union_by_name(
        heaviest.selectExpr("node AS source", "node AS target", "load"),
        with_endpoint_labels(
            edges, F.broadcast(heaviest.withColumnRenamed("load", "label"))
        ),
    ).selectExpr(
        "source",
        "target",
        "nvl(load, 0) AS load",
        "nvl(double(weight), 0) AS weight",
        f"{n_shards} AS n_parts",
        f"{MAX_IMBALANCE * target_load}D AS capacity",
        "0 AS slice",
    )
    partitioned = apply_per_slice(
        graph, 1, subgraphs.balanced_parts, "node STRING, part INT"
    )
    shards = F.broadcast(partitioned.withColumnRenamed("part", "shard"))
    placement = materialize(nodes.join(shards, "node", "left"))
    if placement.filter("shard IS NULL").isEmpty():
        return placement
    return _assign_remaining_nodes(
        _move_nodes(placement, edges, "shard IS NULL", n_shards, target_load),
        n_shards,
        target_load,
    )


def refine_placement(
    nodes: DataFrame, edges: DataFrame, n_shards: int, target_load: float
) -> DataFrame:
    """Reduce the edge cut by moving nodes to their neighbours' shards.

    Only half of the nodes may move per iteration, to avoid neighbours swapping shards.
    """

    def compute_cut_weight(placement: DataFrame) -> float:
        labelled = with_endpoint_labels(
            edges, placement.withColumnRenamed("shard", "label")
        )
        cut_edges = labelled.filter("source_label <> target_label")
        return float(cut_edges.agg(F.sum("weight")).first()[0] or 0)

    cut_weight = compute_cut_weight(nodes)
    is_light = f"load <= {n_shards * target_load / MAX_DRIVER_NODES}"
    for iteration in count():
        if not cut_weight:
            return nodes
        is_movable = f"{is_light} AND xxhash64(node) & 1 = {iteration % 2}"
        moved = _move_nodes(nodes, edges, is_movable, n_shards, target_load)
        if (new_cut_weight := compute_cut_weight(moved)) > (1 - MIN_GAIN) * cut_weight:
            return moved if new_cut_weight < cut_weight else nodes
        nodes, cut_weight = moved, new_cut_weight


def _move_nodes(
    nodes: DataFrame,
    edges: DataFrame,
    is_movable: str,
    n_shards: int,
    target_load: float,
) -> DataFrame:
    """Move eligible nodes to their most strongly connected shard, subject to load balance.

    Two shards can always exchange equal loads. Any excess is limited by the destination's free
    capacity and the origin's surplus. If not all proposed moves fit, they are sampled by hash.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, to)", "weight"
    )
    neighbour_shards = nodes.selectExpr("node AS to", "shard AS goal").dropna()
    affinities = (
        lookup(with_shuffle_hint(symmetric_edges), neighbour_shards, ["to"], "inner")
        .groupBy("node", "goal")
        .agg(F.sum("weight").alias("pull"))
    )
    proposed_moves = materialize(
        affinities.join(with_shuffle_hint(nodes.filter(is_movable)), "node")
        .groupBy("node", "load", *exprs("nvl(shard, -1) AS origin"))
        .agg(
            F.expr(
                "max_by(goal, struct(pull, goal <=> shard, xxhash64(node, goal))) AS goal"
            )
        )
        .filter("goal <> origin")
    )
    rows = proposed_moves.groupBy("origin", "goal").sum("load").collect()
    if not (
        demand := Counter(
            {(origin, destination): load for origin, destination, load in rows}
        )
    ):
        return nodes
    excess = demand - Counter({pair[::-1]: load for pair, load in demand.items()})
    loads = _shard_loads(nodes)
    slack = (MAX_IMBALANCE - 1) * target_load

    def compute_acceptance_rate(origin: int, destination: int) -> float:
        inflow, outflow = (
            sum(load for pair, load in excess.items() if pair[index] == shard) or 1
            for index, shard in ((1, destination), (0, origin))
        )
        surplus = loads[origin] - target_load + slack if origin >= 0 else outflow
        allowed_fraction = max(
            0,
            min(
                1,
                (target_load + slack - loads[destination]) / inflow,
                surplus / outflow,
            ),
        )
        return (
            1
            - (1 - allowed_fraction)
            * excess[origin, destination]
            / demand[origin, destination]
        )

    acceptance_rates = ", ".join(
        f"array{pair}, {compute_acceptance_rate(*pair)}D" for pair in demand
    )
    sample_expr = "pmod(xxhash64(goal, node), 1000000) / 1e6"
    moves = proposed_moves.filter(
        f"{sample_expr} < map({acceptance_rates})[array(origin, goal)]"
    ).drop("load")
    moved = nodes.join(with_shuffle_hint(moves), "node", "left")
    return materialize(moved.selectExpr("node", "load", "nvl(goal, shard) AS shard"))


def _assign_remaining_nodes(
    nodes: DataFrame, n_shards: int, target_load: float
) -> DataFrame:
    """Range-partition unassigned nodes by cumulative load, in proportion to free shard capacity."""
    loads = _shard_loads(nodes)
    if not loads[None]:
        return nodes
    *offsets, free_capacity = accumulate(
        max(0, target_load - loads[shard]) for shard in range(n_shards)
    )
    boundaries = [(round(offset / free_capacity * loads[None]),) for offset in offsets]
    unassigned = nodes.filter("shard IS NULL").selectExpr(
        "node", "load", "xxhash64(node) AS place"
    )
    cumulative_loads = with_running_aggregates(
        unassigned, [], ["place"], so_far=running_sum("load")
    )
    shard = slice_index_sql(["so_far - 1"], boundaries)
    return union_by_name(
        nodes.dropna(), cumulative_loads.selectExpr("node", "load", f"{shard} AS shard")
    )


def _shard_loads(nodes: DataFrame) -> Counter:
    return Counter(dict(nodes.groupBy("shard").sum("load").collect()))

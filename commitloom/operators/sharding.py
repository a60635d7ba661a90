"""Build the key co-occurrence graph and partition it to co-locate related keys on one validator."""

import heapq
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitloom.functions.requests import HAS_TRANSACTION_ID, REFERENCED_KEYS
from commitloom.functions.sql import exprs
from commitloom.operators.graphs import connected_components, with_endpoint_labels
from commitloom.operators.joins import lookup, with_shuffle_hint
from commitloom.operators.placement import (
    MAX_DRIVER_NODES,
    MAX_IMBALANCE,
    assign_node_shards,
    refine_placement,
)
from commitloom.runtime import run_concurrently
from commitloom.sources.scratch import materialize

# Stop growing a cluster at this fraction of one shard's load, so shards can still be balanced.
MAX_CLUSTER_LOAD_FRACTION = 0.04
# Stop coarsening when a level retains at least this fraction of the clusters that have edges.
COARSENING_STOP_RATIO = 0.95


def key_memberships(requests: DataFrame) -> DataFrame:
    """Return one row per ``unit`` and referenced ``account_key``.

    A unit is a transaction id that has a COMMIT. Requests with other ids are never validated
    together, so each forms its own unit.
    """
    commits = requests.filter(f"request_type = 'COMMIT' AND {HAS_TRANSACTION_ID}")
    transaction_ids = commits.selectExpr("transaction_id", "true AS commits").distinct()
    unit_expr = (
        "if(commits, concat('id ', transaction_id), concat('seq ', seq)) AS unit"
    )
    return (
        lookup(requests, transaction_ids, ["transaction_id"])
        .selectExpr(unit_expr, f"explode({REFERENCED_KEYS}) AS account_key")
        .filter("account_key IS NOT NULL")
        .distinct()
    )


def build_key_edges(memberships: DataFrame) -> DataFrame:
    """Build weighted edges from each unit's minimum key to its other keys (a star, not a clique).

    Each unit's edge weights sum to 1, since splitting a unit costs the same regardless of its size.
    """
    centres = memberships.groupBy("unit").agg(
        *exprs("min(account_key) AS source", "count(*) AS n")
    )
    return (
        lookup(memberships, centres, ["unit"], "inner")
        .filter("account_key <> source")
        .groupBy("source", F.col("account_key").alias("target"))
        .agg(*exprs("sum(CAST(1 / (n - 1) AS DECIMAL(8, 6))) AS weight"))
    )


def place_keys(key_loads: DataFrame, edges: DataFrame, n_shards: int) -> DataFrame:
    """Assign each ``account_key`` a ``shard``, balancing ``load`` and keeping the edge cut small.

    Uses multilevel graph partitioning. A connected component is kept intact if it fits in a shard.
    The rest are coarsened by merging strongly connected neighbours until progress stalls. Clusters
    are then assigned by load and connectivity, and a refinement step may move individual keys.
    """
    spark = key_loads.sparkSession
    key_loads, edges = run_concurrently(
        spark, lambda: materialize(key_loads), lambda: materialize(edges)
    )
    target_load = (key_loads.agg(F.sum("load")).first()[0] or 0) / n_shards
    keys, coarse_edges = _cluster_connected_components(
        key_loads, edges, n_shards, target_load
    )
    prev_n_endpoints = math.inf
    while (
        MAX_DRIVER_NODES
        < (n_endpoints := _count_endpoints(coarse_edges))
        < COARSENING_STOP_RATIO * prev_n_endpoints
    ):
        keys, coarse_edges = _merge_neighbour_clusters(
            keys, coarse_edges, MAX_CLUSTER_LOAD_FRACTION * target_load
        )
        prev_n_endpoints = n_endpoints

    clusters = materialize(keys.groupBy("node").agg(F.sum("load").alias("load")))
    cluster_shards = assign_node_shards(
        clusters, coarse_edges, n_shards, target_load
    ).drop("load")
    key_shards = lookup(with_shuffle_hint(keys), cluster_shards, ["node"]).selectExpr(
        "account_key AS node", "load", "shard"
    )
    return refine_placement(
        materialize(key_shards), edges, n_shards, target_load
    ).selectExpr("node AS account_key", "shard", "load")


def _count_endpoints(edges: DataFrame) -> int:
    return edges.selectExpr("explode(array(source, target))").distinct().count()


def _cluster_connected_components(
    key_loads: DataFrame, edges: DataFrame, n_shards: int, target_load: float
) -> list[DataFrame]:
    """Contract each connected component into one cluster if it fits in the least-loaded shard."""
    components = connected_components(edges).withColumnRenamed("node", "account_key")
    members = materialize(
        key_loads.join(with_shuffle_hint(components), "account_key", "left")
    )
    component_loads = (
        members.dropna().groupBy("component").agg(F.sum("load").alias("load"))
    )
    # Collects at most n_shards / MAX_CLUSTER_LOAD_FRACTION rows to the driver.
    heavy_components = (
        component_loads.filter(f"load > {MAX_CLUSTER_LOAD_FRACTION * target_load}")
        .select("load", "component")
        .collect()
    )
    shard_loads = [0] * n_shards
    oversized_components = []
    for load, component in sorted(heavy_components, reverse=True):
        if shard_loads[0] + load <= MAX_IMBALANCE * target_load:
            heapq.heapreplace(shard_loads, shard_loads[0] + load)
        else:
            oversized_components.append(component)
    label = F.when(~F.col("component").isin(oversized_components), F.col("component"))
    keys = members.selectExpr("*", "account_key AS node")
    return _coarsen_graph(
        keys, edges, keys.select("node", F.coalesce(label, "node").alias("label"))
    )


def _merge_neighbour_clusters(
    keys: DataFrame, edges: DataFrame, max_load: float
) -> list[DataFrame]:
    """Merge each cluster into the heavier neighbour with the highest edge weight per unit of load.

    A cluster selected as a merge target does not move. If its candidates would push it over
    ``max_load``, a proportional sample is merged, selected by hash; the rest retry at the next level.
    """
    clusters = keys.groupBy("node").agg(F.sum("load").alias("label"))
    merge_candidates = materialize(
        with_endpoint_labels(edges, clusters)
        .selectExpr(
            "weight",
            """sort_array(array(
                struct(source_label AS load, xxhash64(source) AS tie, source AS node),
                struct(target_label AS load, xxhash64(target) AS tie, target AS node)
            )) AS ends""",
        )
        .filter(f"ends[0].load + ends[1].load <= {max_load}")
        .groupBy(*exprs("ends[0].node AS node", "ends[0].load AS load"))
        .agg(
            *exprs(
                "max_by(ends[1], struct(weight / ends[1].load, ends[1].tie)) AS choice"
            )
        )
        .selectExpr(
            "node",
            "load",
            "choice.node AS partner",
            f"{max_load} - choice.load AS room",
        )
    )
    incoming_loads = merge_candidates.groupBy("partner").agg(
        F.sum("load").alias("demand")
    )
    accepted_merges = (
        lookup(
            with_shuffle_hint(merge_candidates), incoming_loads, ["partner"], "inner"
        )
        .filter("pmod(xxhash64(node, partner), 1000) < 1000 * room / demand")
        .join(
            with_shuffle_hint(incoming_loads.selectExpr("partner AS node")),
            "node",
            "left_anti",
        )
    )
    clusters_with_targets = clusters.join(
        with_shuffle_hint(accepted_merges), "node", "left"
    )
    cluster_labels = materialize(
        clusters_with_targets.selectExpr("node", "coalesce(partner, node) AS label")
    )
    return _coarsen_graph(keys, edges, cluster_labels)


def _coarsen_graph(
    keys: DataFrame, edges: DataFrame, cluster_labels: DataFrame
) -> list[DataFrame]:
    """Contract each ``node`` into the cluster given by its ``label``; return the keys and edges."""
    coarse_edges = (
        with_endpoint_labels(edges, cluster_labels)
        .filter("source_label <> target_label")
        .groupBy(
            *exprs(
                "least(source_label, target_label) AS source",
                "greatest(source_label, target_label) AS target",
            )
        )
        .agg(F.sum("weight").alias("weight"))
    )
    coarse_keys = lookup(with_shuffle_hint(keys), cluster_labels, ["node"]).selectExpr(
        "account_key", "load", "label AS node"
    )
    return run_concurrently(
        keys.sparkSession,
        lambda: materialize(coarse_keys),
        lambda: materialize(coarse_edges),
    )

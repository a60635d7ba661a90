"""Reachability, connected components and cycles over edge tables (``source``, ``target``).

Transaction log graphs are deep: the commits on one hot key form a path as long as the log.
Traversing one edge per Spark job would be far too slow, so these operators either traverse whole
paths within a bounded subgraph per task, or contract the graph geometrically.
"""

import logging
from itertools import count

from pyspark.sql import DataFrame

from commitloom.functions.sql import MAX_LONG, MIN_LONG, exprs
from commitloom.operators import subgraphs
from commitloom.operators.joins import lookup, with_shuffle_hint, union_by_name
from commitloom.operators.slices import (
    compute_slice_boundaries,
    in_slices,
    max_slice_rows,
    min_slice_rows,
    apply_per_slice,
    slice_count,
    slice_index_sql,
    collect_slice_ids,
)
from commitloom.runtime import run_concurrently
from commitloom.sources.scratch import IterationState, materialize

log = logging.getLogger(__name__)

MAX_LABEL_TABLES = 8


def propagate_min_label(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the minimum label that reaches each node from ``seeds`` (``node``, ``label``).

    An edge propagates only labels less than its ``below``, clamped to a minimum of ``at_least``.
    Edges are sliced by ``place``, which should be close for consecutive edges on a path, since
    each slice crossing costs an iteration. An iteration reads only the edges that an updated
    label can still traverse, and writes only the labels that it improves.
    """
    sort_key = ("place", "xxhash64(source, target)")
    boundaries = compute_slice_boundaries(edges, sort_key)
    n_slices = len(boundaries) + 1
    sliced = edges.selectExpr(
        "*", f"{slice_index_sql(sort_key, boundaries)} AS slice"
    ).drop("place")
    schema = f"node {_node_type(edges)}, label BIGINT, origin INT"

    def merge_min_labels(*labels: DataFrame) -> DataFrame:
        min_exprs = exprs("min(label) AS label", "min_by(origin, label) AS origin")
        return union_by_name(*labels).groupBy("node").agg(*min_exprs)

    def build_frontier(active_edges: DataFrame, labels: DataFrame) -> DataFrame:
        source_labels = labels.withColumnRenamed("node", "source")
        return (
            lookup(with_shuffle_hint(active_edges), source_labels, ["source"], "inner")
            .filter("label < below AND slice <> origin")
            .select("slice", "source", "label")
            .distinct()
        )

    updated = merge_min_labels(seeds.selectExpr("node", "label", "-1 AS origin"))
    if n_slices == 1:
        reached = apply_per_slice(
            union_by_name(sliced, build_frontier(sliced, updated)),
            1,
            subgraphs.flood,
            schema,
        )
        return materialize(merge_min_labels(updated, reached).drop("origin"))

    sliced = materialize(sliced.repartitionById(n_slices, "slice"))
    updated = materialize(updated)
    label_tables = [updated]
    frontier_state = IterationState()
    merged_state = IterationState()
    while (min_label := updated.selectExpr("min(label)").first()[0]) is not None:
        active_edges = sliced.filter(f"below > {min_label}L")
        frontier = frontier_state.replace(build_frontier(active_edges, updated))
        if not (active_slices := collect_slice_ids(frontier)):
            break
        log.info("Spreading labels in %d of %d slices", len(active_slices), n_slices)
        slice_input = union_by_name(
            active_edges.filter(in_slices(active_slices, n_slices)), frontier
        )
        reached = merge_min_labels(
            apply_per_slice(slice_input, n_slices, subgraphs.flood, schema)
        )
        known_labels = union_by_name(*label_tables).selectExpr(
            "node AS known_node", "label AS known_label"
        )
        not_improved = exprs("node = known_node", "label >= known_label")
        updated = materialize(
            reached.join(with_shuffle_hint(known_labels), not_improved, "left_anti")
        )
        label_tables.append(updated)
        if len(label_tables) > MAX_LABEL_TABLES:
            label_tables = [merged_state.replace(merge_min_labels(*label_tables))]
    return merge_min_labels(*label_tables).drop("origin")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in an undirected graph, identified by a member.

    Each iteration contracts every node into its first neighbour in a new pseudo-random order,
    which removes a constant fraction of the nodes regardless of the graph's diameter (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). This repeats until the
    graph fits in a single task.
    """
    state, contractions = IterationState(), []
    edges = state.replace(edges.select("source", "target"))
    while edges.count() > min_slice_rows(edges.sparkSession):
        level = len(contractions)
        min_endpoint = (
            f"if(xxhash64({level}, source) < xxhash64({level}, target), source, target)"
        )
        representatives = materialize(
            edges.selectExpr(
                "explode(array(source, target)) AS node", f"{min_endpoint} AS candidate"
            )
            .groupBy("node")
            .agg(*exprs(f"min_by(candidate, xxhash64({level}, candidate)) AS label"))
        )
        contractions.append(representatives)
        edges = state.replace(
            with_endpoint_labels(edges, representatives)
            .filter("source_label <> target_label")
            .selectExpr(
                "least(source_label, target_label) AS source",
                "greatest(source_label, target_label) AS target",
            )
            .distinct()
        )

    schema = f"node {_node_type(edges)}, component {_node_type(edges)}"
    components = apply_per_slice(
        edges.selectExpr("*", "0 AS slice"), 1, subgraphs.components, schema
    )
    for representatives in reversed(contractions):
        label_components = components.withColumnRenamed("node", "label")
        components = lookup(
            with_shuffle_hint(representatives), label_components, ["label"]
        ).selectExpr("node", "coalesce(component, label) AS component")
    return components


def cyclic_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected ``component`` of each ``node`` that lies on a cycle.

    Nodes are integers, and this is fastest when most edges point to a higher node. All nodes on a
    cycle have the same minimum reachable node, so only edges whose endpoints share it are kept.
    This yields disjoint equivalence classes, which tasks search for cycles. A class too large for
    one task is split randomly, leaving a constant fraction of it on average for the next iteration.
    """
    spark = edges.sparkSession
    results = []
    for iteration in count():
        reversed_edges = edges.selectExpr(
            "target AS source",
            "source AS target",
            "source AS below",
            f"{MIN_LONG}L AS at_least",
            "target AS place",
        )
        back_edge_targets = edges.filter("target < source").selectExpr(
            "target AS node", "target AS label"
        )
        class_edges = materialize(
            with_endpoint_labels(
                edges, propagate_min_label(reversed_edges, back_edge_targets)
            )
            .filter("source_label = target_label")
            .selectExpr("source", "target", "source_label AS root")
        )
        n_edges = class_edges.count()
        large_classes = (
            class_edges.groupBy("root")
            .count()
            .filter(f"count > {max_slice_rows(spark)}")
        )
        if n_edges <= max_slice_rows(spark) or large_classes.isEmpty():
            return union_by_name(_find_cycles_per_class(class_edges, n_edges), *results)

        components, edges = _split_graph(
            lookup(class_edges, large_classes, ["root"], "left_semi"), iteration
        )
        small_class_edges = lookup(class_edges, large_classes, ["root"], "left_anti")
        results += [components, _find_cycles_per_class(small_class_edges, n_edges)]


def _split_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return some of a graph's cyclic components and a subset of edges containing all the rest.

    Each node gets a random rank. Nodes in a component share the minimum rank that reaches them
    and the minimum rank they can reach. Nodes for which both are the same rank form a complete
    component.
    """
    ranks = edges.selectExpr("explode(array(source, target)) AS node").selectExpr(
        "node", f"xxhash64({seed}, node) AS label"
    )

    def propagate_min_rank(source_col: str, target_col: str) -> DataFrame:
        edge_exprs = (
            f"{source_col} AS source",
            f"{target_col} AS target",
            f"{source_col} AS place",
        )
        unbounded_edges = edges.selectExpr(
            *edge_exprs, f"{MAX_LONG}L AS below", f"{MIN_LONG}L AS at_least"
        )
        return propagate_min_label(unbounded_edges, ranks).withColumnRenamed(
            "label", f"from_{source_col}"
        )

    forward_ranks, backward_ranks = run_concurrently(
        edges.sparkSession,
        lambda: propagate_min_rank("source", "target"),
        lambda: propagate_min_rank("target", "source"),
    )
    ranked = materialize(forward_ranks.join(with_shuffle_hint(backward_ranks), "node"))
    resolved = ranked.filter("from_source = from_target")
    sizes = resolved.groupBy("from_source").agg(
        *exprs("min(node) AS component", "count(*) AS n")
    )
    components = lookup(
        with_shuffle_hint(resolved), sizes.filter("n > 1"), ["from_source"], "inner"
    )
    classes = ranked.filter("from_source <> from_target").selectExpr(
        "node", "struct(from_source, from_target) AS label"
    )
    class_edges = with_endpoint_labels(edges, classes).filter(
        "source_label = target_label"
    )
    return components.select("node", "component"), materialize(
        class_edges.select("source", "target")
    )


def _find_cycles_per_class(class_edges: DataFrame, n_edges: int) -> DataFrame:
    n_slices = slice_count(class_edges.sparkSession, n_edges)
    sliced = class_edges.selectExpr(
        "source", "target", f"pmod(hash(root), {n_slices}) AS slice"
    )
    return apply_per_slice(
        sliced, n_slices, subgraphs.cycles, "node BIGINT, component BIGINT"
    )


def with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``source_label`` and ``target_label``, dropping edges with an unlabelled endpoint."""
    for endpoint in ("source", "target"):
        endpoint_labels = labels.selectExpr(
            f"node AS {endpoint}", f"label AS {endpoint}_label"
        )
        edges = lookup(with_shuffle_hint(edges), endpoint_labels, [endpoint], "inner")
    return edges


def _node_type(edges: DataFrame) -> str:
    return edges.schema["source"].dataType.simpleString()

"""Bin packing of document pieces into as few training sequences as possible.

Pieces are distributed across shards of bounded size, and the search uses only their lengths. Each
shard is optimized by an island-model genetic algorithm, with islands running in separate tasks.
Between epochs, a shuffle migrates each island's best packing to the next island in a ring. The
lowest-cost packing is selected for each shard.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitloom.functions.sql import exprs
from commitloom.llm.arrays import to_list_array, lengths_to_offsets
from commitloom.llm.genetic import Island
from commitloom.llm.tokens import SEQUENCE_TOKENS
from commitloom.sources.scratch import materialize

PACKINGS_SCHEMA = "shard BIGINT, island INT, lengths ARRAY<INT>, rank INT, cost DOUBLE, bins ARRAY<INT>"


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = 16_384,
    n_islands: int = 3,
    n_epochs: int = 3,
    n_children: int = 40,
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in it.

    Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved.
    Duplicate rows are packed individually. A null length counts as 0, and a piece of at least
    ``capacity`` gets its own sequence. Each island generates ``n_children`` offspring per epoch.
    """
    pieces_with_ids = materialize(
        pieces.selectExpr(
            "struct(*) AS row",
            "greatest(bigint(length), 0) AS length",
            "monotonically_increasing_id() AS piece_id",
        )
    )
    short_pieces = pieces_with_ids.filter(f"length < {capacity}").selectExpr(
        "int(length) AS length", "piece_id"
    )
    n_shards = max(1, math.ceil(short_pieces.count() / shard_pieces))
    # Assign pieces round-robin in length order so all shards get a similar length distribution.
    shards = materialize(
        short_pieces.sortWithinPartitions("length", "piece_id")
        .withColumn("shard", F.expr(f"monotonically_increasing_id() % {n_shards}"))
        .groupBy("shard")
        .agg(F.expr("sort_array(collect_list(struct(length, piece_id))) AS members"))
    )

    packings = shards.selectExpr(
        "shard",
        f"explode(sequence(0, {n_islands - 1})) AS island",
        "members.length AS lengths",
        "CAST(NULL AS ARRAY<INT>) AS bins",
    )
    n_tasks = max(
        math.ceil(n_shards / 8), pieces.sparkSession.sparkContext.defaultParallelism
    )
    for epoch in range(n_epochs):
        populations = _with_migrants(packings, n_islands) if epoch else packings
        packings = _run_epoch(populations, n_tasks, capacity, epoch, n_children)
    best_packings = packings.groupBy("shard").agg(
        F.expr("min_by(bins, struct(cost, island)) AS bins")
    )

    bin_window = "OVER (PARTITION BY shard, bins ORDER BY members.piece_id)"
    assignments = (
        shards.join(best_packings, "shard")
        .selectExpr("shard", "inline(arrays_zip(members, bins))")
        .selectExpr(
            "members.piece_id",
            f"first(members.piece_id) {bin_window} AS sequence_id",
            f"sum(members.length) {bin_window} - members.length AS offset",
        )
    )
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.coalesce("sequence_id", "piece_id"))
        .withField("offset", F.coalesce("offset", F.lit(0)))
    )
    return (
        pieces_with_ids.join(assignments, "piece_id", "left")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate each sequence's binary ``ids`` and list its ``doc_ids`` and ``offsets``."""
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(*exprs("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _with_migrants(packings: DataFrame, n_islands: int) -> DataFrame:
    target_islands = (
        f"if(rank = 0, array(island, (island + 1) % {n_islands}), array(island))"
    )
    return packings.selectExpr(
        "shard", f"explode({target_islands}) AS island", "lengths", "bins"
    )


def _run_epoch(
    packings: DataFrame, n_tasks: int, capacity: int, epoch: int, n_children: int
) -> DataFrame:
    def evolve_island(group: pa.Table) -> pa.Table:
        seed = (group["shard"][0].as_py(), group["island"][0].as_py(), epoch)
        island = Island(group["lengths"][0].values.to_numpy(), capacity, seed)
        # Sort so that ties between equal-cost packings do not depend on shuffle order.
        initial_population = sorted(
            (bins.values.to_numpy() for bins in group["bins"].drop_null()), key=bytes
        )
        population = island.evolve(initial_population or island.founders(), n_children)
        bins = to_list_array(
            lengths_to_offsets(list(map(len, population))), np.concatenate(population)
        )
        return (
            group.select(["shard", "island", "lengths"])
            .take([0] * len(population))
            .append_column("rank", pa.array(range(len(population)), pa.int32()))
            .append_column("cost", pa.array(map(island.cost, population)))
            .append_column("bins", bins.cast(pa.list_(pa.int32())))
        )

    # The data is small but CPU-intensive, so fix the partition count to prevent AQE coalescing.
    islands = packings.repartition(n_tasks, "shard", "island").groupBy(
        "shard", "island"
    )
    return islands.applyInArrow(evolve_island, PACKINGS_SCHEMA)

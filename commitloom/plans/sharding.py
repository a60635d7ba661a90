"""Plan how to shard account keys across multiple validators."""

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.sql import exprs
from commitloom.operators.graphs import connected_components
from commitloom.operators.joins import lookup, with_shuffle_hint
from commitloom.operators.sharding import build_key_edges, key_memberships, place_keys
from commitloom.sources.inputs import TableLocations, load
from commitloom.sources.scratch import materialize, output_folder, scratch_scope
from commitloom.sources.tables import publish


def independent_key_groups(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Group keys into connected components, where keys are linked by sharing a transaction.

    Each group is identified by its minimum key and could be validated independently.
    """
    memberships = materialize(key_memberships(load(spark, data, "requests")))
    components = connected_components(build_key_edges(memberships)).withColumnRenamed(
        "node", "account_key"
    )
    members = materialize(
        memberships.select("account_key")
        .distinct()
        .join(with_shuffle_hint(components), "account_key", "left")
        .selectExpr("account_key", "coalesce(component, account_key) AS component")
    )
    groups = members.groupBy("component").agg(
        *exprs("min(account_key) AS group_key", "count(*) AS group_size")
    )
    return lookup(with_shuffle_hint(members), groups, ["component"], "inner").drop(
        "component"
    )


def assign_key_shards(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    n_shards: int = 16,
) -> DataFrame:
    """Write ``key_shards``: load-balanced validator shards with few cross-shard transactions.

    A key's load is the number of transactions that reference it. The ``metrics`` table compares
    the number of cross-shard transactions against a hash partitioning baseline.
    """
    output = output_folder(spark, output)
    with scratch_scope():
        memberships = materialize(key_memberships(load(spark, data, "requests")))
        key_loads = memberships.groupBy("account_key").agg(*exprs("count(*) AS load"))
        shards = publish(
            place_keys(key_loads, build_key_edges(memberships), n_shards),
            f"{output}/key_shards",
        )
        hash_shard_expr = f"pmod(hash(account_key), {n_shards})"
        metrics = (
            lookup(with_shuffle_hint(memberships), shards, ["account_key"], "inner")
            .groupBy("unit")
            .agg(
                *exprs(
                    "min(shard) < max(shard) AS spans",
                    f"min({hash_shard_expr}) < max({hash_shard_expr}) AS spans_if_hashed",
                )
            )
            .selectExpr(
                "count(*) AS n_transactions",
                "count_if(spans) AS n_spanning",
                "count_if(spans_if_hashed) AS n_spanning_if_hashed",
            )
        )
        publish(metrics, f"{output}/metrics")
    return shards

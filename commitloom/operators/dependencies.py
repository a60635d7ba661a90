"""Analyze read and write dependencies between the transactions of a recorded run."""

from pyspark.sql import DataFrame

from commitloom.functions.requests import HAS_TRANSACTION_ID, STATUS_READ_OK
from commitloom.functions.sql import MAX_LONG, exprs
from commitloom.functions.versions import STORED_AMOUNT
from commitloom.operators.entries import explode_entries
from commitloom.operators.graphs import (
    cyclic_components,
    propagate_min_label,
    with_endpoint_labels,
)
from commitloom.operators.joins import with_shuffle_hint, union_by_name
from commitloom.operators.scan import (
    next_value,
    previous_value,
    with_running_aggregates,
)
from commitloom.operators.versions import build_version_history
from commitloom.runtime import run_concurrently
from commitloom.sources.scratch import materialize


def explode_read_amounts(responses: DataFrame) -> DataFrame:
    """Return one row per entry of the successful READ responses that have a transaction id."""
    reads = responses.filter(
        f"status = {STATUS_READ_OK} AND {HAS_TRANSACTION_ID}"
    ).selectExpr(
        "response_id",
        "transaction_id",
        "unix_millis(received_at) AS received_ms",
        "kvs",
    )
    entries = explode_entries(reads, "kvs")
    return entries.selectExpr("* EXCEPT (amount)", f"{STORED_AMOUNT} AS amount")


def find_cyclic_transactions(
    balances: DataFrame, writes: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the stored transactions that violate serializability, each with its ``component``."""
    writer = "nullif(transaction_id, '')"
    versions = materialize(
        build_version_history(
            balances, writes, next=next_value(f"struct({writer} AS writer)")
        ).selectExpr(
            "account_key",
            "amount",
            "stamp",
            f"{writer} AS writer",
            "next.writer AS next_writer",
        )
    )
    # Label transactions in commit order so that nearly all edges point to a higher label.
    in_commit_order = (
        versions.filter("writer IS NOT NULL")
        .groupBy("writer")
        .agg(*exprs("max(stamp) AS stamp"))
        .orderBy("stamp", "writer")
        .selectExpr("writer AS node", "monotonically_increasing_id() AS label")
    )
    node_labels, dependencies = run_concurrently(
        versions.sparkSession,
        lambda: materialize(in_commit_order),
        lambda: _build_dependency_edges(versions, explode_read_amounts(responses)),
    )
    edges = with_endpoint_labels(dependencies, node_labels).selectExpr(
        "source_label AS source", "target_label AS target"
    )
    id_lookup = with_shuffle_hint(
        node_labels.selectExpr("label AS node", "node AS transaction_id")
    )
    return (
        cyclic_components(materialize(edges.distinct()))
        .join(id_lookup, "node")
        .drop("node")
    )


def _build_dependency_edges(versions: DataFrame, reads: DataFrame) -> DataFrame:
    """Build precedence edges that order a version's writer, its readers, then the next writer.

    Responses carry no version timestamps, so each read is matched to the latest version at or
    before it that has the same amount and was not written by the reading transaction.
    """
    timeline = union_by_name(
        versions.selectExpr(
            "account_key",
            "amount",
            "stamp AS at_ms",
            "0 AS phase",
            "0L AS tie",
            "struct(writer, next_writer) AS version",
        ),
        reads.selectExpr(
            "account_key",
            "amount",
            "received_ms AS at_ms",
            "1 AS phase",
            "response_id AS tie",
            "transaction_id AS reader",
        ),
    )
    keys = ["account_key", "amount"]
    order_by = ["at_ms", "phase", "tie"]
    with_latest = with_running_aggregates(
        timeline, keys, order_by, distinct=True, newest=previous_value("version")
    )
    prior_version_sql = (
        "if(phase = 0 AND NOT version.writer <=> newest.writer, newest, NULL)"
    )
    read_edges = (
        with_running_aggregates(
            with_latest,
            keys,
            order_by,
            like=timeline,
            by_another=previous_value(prior_version_sql),
        )
        .filter("phase = 1")
        .selectExpr("reader", "if(newest.writer <=> reader, by_another, newest) AS saw")
        .selectExpr(
            "stack(2, saw.writer, reader, reader, saw.next_writer) AS (source, target)"
        )
    )
    write_edges = versions.selectExpr("writer AS source", "next_writer AS target")
    return read_edges.unionByName(write_edges).filter("source <> target")


def compute_taint_times(writes: DataFrame) -> DataFrame:
    """Propagate taint from manual edits through commits; return the earliest ``tainted_ms`` per key.

    Keys and commits are the nodes of a graph. A key taints any commit that writes it strictly
    later, and a commit taints all of its keys at its own timestamp.
    """
    key_node = "concat('key ', account_key)"
    commit_node = "concat('commit ', stamp, ' ', transaction_id)"
    in_edge = f"{key_node}, {commit_node}, stamp"
    out_edge = f"{commit_node}, {key_node}, {MAX_LONG}L"
    edges = writes.filter(HAS_TRANSACTION_ID).selectExpr(
        f"stack(2, {in_edge}, {out_edge}) AS (source, target, below)",
        "stamp AS at_least",
        "stamp AS place",
    )
    manual_edits = writes.filter(f"{HAS_TRANSACTION_ID} IS NOT TRUE").selectExpr(
        f"{key_node} AS node", "stamp AS label"
    )
    return (
        propagate_min_label(edges, manual_edits)
        .filter("startswith(node, 'key ')")
        .selectExpr("substr(node, 5) AS account_key", "label AS tainted_ms")
    )

"""Tests that sketches meet their error bounds and shard assignment outperforms hash partitioning."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from commitloom import plans, streaming
from commitloom.definitions import load_sql_definitions
from commitloom.sources.tables import read_table
from tests.building import commit, write_tables
from tests.comparing import run_duckdb_query, collect_sorted_rows


@pytest.fixture(params=["sample", "awkward"])
def tables(request, samples, awkward):
    return awkward if request.param == "awkward" else str(samples / "sf0.1")


def assert_quantiles(estimates, observations):
    """Compare rows of (group..., count, max, p50, p99, p99.9) with raw (group..., value) rows."""
    groups = defaultdict(list)
    for *group, value in collect_sorted_rows(observations):
        groups[tuple(group)].append(value)
    rows = collect_sorted_rows(estimates)
    assert sorted(row[:-5] for row in rows) == sorted(groups)
    for row in rows:
        values = sorted(groups[row[:-5]])
        n = len(groups[row[:-5]])
        assert row[-5:-3] == (n, values[-1])
        assert row[-3] <= row[-2] <= row[-1]
        for quantile, estimate in zip((0.5, 0.99, 0.999), row[-3:]):
            min_rank = math.floor((quantile - 0.001) * n)
            max_rank = math.ceil((quantile + 0.001) * n) + 1
            assert (
                values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]
            )


def test_call_latency_quantiles(spark, tables):
    latency_query = f"""
        SELECT epoch_ms(any_value(sent_at)) // 3600000 * 3600000, c.request_type, latency_us
        FROM ({load_sql_definitions(plans)["correlate_responses"]}) c JOIN client_calls USING (call_id)
        WHERE NOT timed_out GROUP BY call_id, c.request_type, latency_us
    """
    assert_quantiles(
        plans.approx_call_latency(spark, tables),
        run_duckdb_query(tables, latency_query),
    )


def test_store_lag_quantiles(spark, tables):
    lag_query = """
        SELECT stamp // 900000 * 900000, min(epoch_us(applied_at)) // 1000 - stamp
        FROM store_writes WHERE stamp > 0 GROUP BY account_key, stamp
    """
    assert_quantiles(
        plans.approx_store_lag(spark, tables), run_duckdb_query(tables, lag_query)
    )


def test_distinct_counts(spark, tables):
    activity_query = """
        SELECT epoch_us(ts) // 900000000 * 900000,
            flatten(list(read_keys) FILTER (request_type = 'READ')),
            flatten(list([w.account_key FOR w IN writes]) FILTER (request_type = 'COMMIT')),
            list(nullif(transaction_id, ''))
        FROM requests GROUP BY 1
    """
    estimates = sorted(collect_sorted_rows(plans.approx_active_keys(spark, tables)))
    cumulative_keys = set()
    for estimate, (window_start_ms, *value_lists) in zip(
        estimates,
        sorted(collect_sorted_rows(run_duckdb_query(tables, activity_query))),
        strict=True,
    ):
        read_keys, written_keys, txn_ids = (
            set(values or []) - {None} for values in value_lists
        )
        cumulative_keys |= read_keys | written_keys
        assert estimate[0] == window_start_ms
        assert estimate[1:] == pytest.approx(
            [len(read_keys), len(written_keys), len(txn_ids), len(cumulative_keys)],
            rel=0.05,
        )


def test_sharding_balances_load_and_colocates_key_clusters(spark, tmp_path):
    rng, requests = Random(8), []
    for seq in range(3_000):
        keys = [f"circle {seq % 60} key {n}" for n in rng.sample(range(6), 2)]
        requests.append(commit(seq, seq, f"t{seq}", **dict.fromkeys(keys, 1.0)))
    requests += [commit(-seq, 0, None, loner=1.0) for seq in range(1, 1_500)]
    shards_df = plans.assign_key_shards(
        spark, write_tables(tmp_path, requests=requests), tmp_path, n_shards=4
    )

    loads = Counter()
    for row in shards_df.collect():
        loads[row.shard] += row.load
    assert (
        shards_df.count() == shards_df.select("account_key").distinct().count() == 361
    )
    assert sorted(loads) == [0, 1, 2, 3]
    assert max(loads.values()) <= 1.1 * loads.total() / 4
    metrics = read_table(spark, tmp_path / "metrics").first()
    assert metrics.n_spanning <= 0.1 * metrics.n_spanning_if_hashed


@pytest.mark.parametrize(
    ("n_circles", "circle_keys", "stray_share"),
    [(16, 200, 0), (3_000, 8, 0), (320, 40, 0.01)],
)
def test_sharding_colocates_key_clusters_at_scale(
    spark, tmp_path, n_circles, circle_keys, stray_share
):
    def build_write_expr(seed, cluster_expr):
        return f"struct(concat({cluster_expr}, ' ', pmod(xxhash64(id, {seed}), {circle_keys})), 1D)"

    source_cluster = f"id % {n_circles}"
    is_cross_cluster = f"pmod(hash(id), 1000) < {1000 * stray_share}"
    target_cluster = (
        f"if({is_cross_cluster}, pmod(hash(id, 0), {n_circles}), {source_cluster})"
    )
    writes_expr = f"array({build_write_expr(1, source_cluster)}, {build_write_expr(2, target_cluster)})"
    spark.range(4 * n_circles * circle_keys).selectExpr(
        "id AS seq",
        "'COMMIT' AS request_type",
        f"CAST({writes_expr} AS ARRAY<STRUCT<account_key: STRING, amount: DOUBLE>>) AS writes",
    ).write.parquet(f"{tmp_path}/requests.parquet")
    shards_df = plans.assign_key_shards(spark, tmp_path, tmp_path)

    loads = [load for _, load in shards_df.groupBy("shard").sum("load").collect()]
    assert loads == pytest.approx([sum(loads) / 16] * 16, rel=0.1)
    metrics = read_table(spark, tmp_path / "metrics").first()
    assert metrics.n_spanning <= 5 * stray_share * metrics.n_transactions


@pytest.mark.parametrize(
    "job",
    [
        plans.approx_active_keys,
        plans.approx_call_latency,
        plans.approx_store_lag,
        plans.assign_key_shards,
        streaming.stream_hot_keys,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()


def test_each_edge_case_key_is_assigned_one_shard(spark, awkward):
    expected_keys = run_duckdb_query(
        awkward, load_sql_definitions(plans)["independent_key_groups"]
    ).select(["account_key"])
    shards_df = plans.assign_key_shards(spark, awkward).filter("shard BETWEEN 0 AND 15")
    assert collect_sorted_rows(shards_df.select("account_key")) == collect_sorted_rows(
        expected_keys
    )


def test_hot_keys_count_each_edge_case_row_once(spark, awkward):
    hot_keys_query = """
        SELECT key, count(*) AS n, (SELECT count(*) FROM requests) AS total
        FROM (
            SELECT unnest(list_distinct(list_concat(read_keys, written))) AS key
            FROM (SELECT read_keys, [w.account_key FOR w IN writes] AS written FROM requests)
        ) GROUP BY key HAVING n >= 0.005 * total
    """
    assert collect_sorted_rows(
        streaming.stream_hot_keys(spark, awkward)
    ) == collect_sorted_rows(run_duckdb_query(awkward, hot_keys_query))

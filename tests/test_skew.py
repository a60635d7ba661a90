"""Test that skewed keys are split across multiple tasks without changing the results."""

from bisect import bisect_right
from random import Random

import pytest
from pyspark.sql import functions as F

from commitloom.operators.joins import count_events_in_spans, lookup
from commitloom.operators.scan import (
    next_value,
    max_before,
    previous_value,
    running_sum,
    with_running_aggregates,
)
from commitloom.operators.slices import (
    MIN_ROWS_SETTING,
    compute_slice_boundaries,
    slice_index_sql,
)
from tests.comparing import sort_rows, collect_sorted_rows

RUNNING_AGGREGATES = {
    "total": running_sum("value"),
    "top": max_before("value"),
    "before": previous_value("value"),
    "after": next_value("value"),
    "upcoming": next_value("value", inclusive=True),
}


def brute_force_aggregates(rows, grouped):
    for key, pos, value in rows:
        group = sorted(
            (p, v) for k, p, v in rows if (k == key or not grouped) and v is not None
        )
        preceding = [v for p, v in group if p < pos]
        following = [v for p, v in group if p > pos]
        current = [] if value is None else [value]
        yield (
            key,
            pos,
            value,
            sum(preceding + current) if preceding + current else None,
            max(preceding, default=None),
            next(reversed(preceding), None),
            next(iter(following), None),
            next(iter(current + following), None),
        )


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def unmerged_spark(spark):
    """Return a session with partition coalescing and broadcast joins disabled to expose skew."""
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, 100)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize("n_cuts", [0, 1, 15, 16, 100])
def test_slice_index_matches_binary_search(spark, n_cuts):
    rng = Random(n_cuts)
    values = [-(2**63), -1, 0, 1, 2**63 - 1]
    points = [(first, second) for first in values for second in values]
    boundaries = sorted(rng.choices(points, k=n_cuts))
    indexed = spark.createDataFrame(points, "a LONG, b LONG").selectExpr(
        "*", slice_index_sql(["a", "b"], boundaries)
    )
    assert collect_sorted_rows(indexed) == sort_rows(
        (*point, bisect_right(boundaries, point)) for point in points
    )


def test_slice_boundaries_follow_quantiles_despite_outliers(unmerged_spark):
    skewed = unmerged_spark.range(8_000).selectExpr(
        "if(id < 7990, id, id * 1000000) AS place"
    )
    boundaries = [pos for (pos,) in compute_slice_boundaries(skewed, ["place"])]
    assert boundaries == pytest.approx(range(1_000, 8_000, 1_000), abs=400)


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("n_copies", [0, 300])
def test_running_aggregates_match_brute_force(sliced_spark, by, n_copies):
    rng = Random(1)
    keys = ["hot"] * 4 + [None] * 3 + ["a", "b", "c"]
    # Some slices contain only null values, so aggregates must propagate across them.
    rows = [
        (
            rng.choice(keys),
            pos,
            None if 150 < pos < 450 else rng.choice([None, -3, 1, 8]),
        )
        for pos in range(600)
    ]
    duplicates = rows[::7] + [rows[40]] * n_copies
    df = sliced_spark.createDataFrame(
        rows + duplicates, "key STRING, place LONG, value LONG"
    )
    result = with_running_aggregates(
        df, by, ["place"], distinct=True, **RUNNING_AGGREGATES
    )
    assert collect_sorted_rows(result) == sort_rows(
        brute_force_aggregates(rows, bool(by))
    )


@pytest.mark.parametrize("n_losers", [1, 200])
def test_running_aggregates_deduplicate_using_tiebreaker(sliced_spark, n_losers):
    preferred = [("hot", pos, pos) for pos in range(200)]
    duplicates = [("hot", pos, 1_000) for pos in range(200)] + [
        ("hot", 7, 999)
    ] * n_losers
    df = sliced_spark.createDataFrame(
        duplicates + preferred, "key STRING, place LONG, value LONG"
    )
    result = with_running_aggregates(
        df, ["key"], ["place"], distinct=True, prefer=["value"], **RUNNING_AGGREGATES
    )
    assert collect_sorted_rows(result) == sort_rows(
        brute_force_aggregates(preferred, True)
    )


def test_running_aggregates_split_hot_key_across_partitions(unmerged_spark):
    df = unmerged_spark.range(40_000).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "id AS place"
    )
    result = with_running_aggregates(df, ["key"], ["place"], n=running_sum("1")).filter(
        "n > 0"
    )
    assert largest_partition_fraction(result) < 0.2


def test_lookup_against_aggregate_splits_hot_key_across_partitions(unmerged_spark):
    unmerged_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    unmerged_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = unmerged_spark.range(80_000).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "md5(string(id)) AS text"
    )
    joined = lookup(df, df.groupBy("key").count(), ["key"]).filter(
        "length(text) + count > 0"
    )
    assert largest_partition_fraction(joined) < 0.2


def test_count_events_in_spans_matches_brute_force(sliced_spark):
    rng = Random(2)
    keys = ["hot", "hot", "a", "b"]
    events = [(rng.choice(keys), rng.randrange(60), seq) for seq in range(150)]
    spans = {
        (
            rng.choice([*keys, "none"]),
            rng.randrange(60),
            rng.randrange(60),
            rng.randrange(150),
        )
        for _ in range(200)
    }
    expected = []
    for key, from_ms, to_ms, to_seq in spans:
        matches = [
            e
            for e in events
            if e[0] == key and from_ms <= e[1] and e[1:] < (to_ms, to_seq)
        ]
        if matches:
            expected.append(
                (key, from_ms, to_ms, to_seq, len(matches), min(matches)[2])
            )
    result = count_events_in_spans(
        sliced_spark.createDataFrame(
            [*spans, *spans], "key STRING, from_ms LONG, to_ms LONG, to_seq LONG"
        ),
        sliced_spark.createDataFrame(events, "key STRING, stamp LONG, seq LONG"),
        "key",
        ["from_ms", "to_ms", "to_seq"],
    )
    assert collect_sorted_rows(
        result.withColumn("first_event", F.col("first_event.seq"))
    ) == sort_rows(expected)

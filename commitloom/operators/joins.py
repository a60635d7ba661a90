"""Join helpers for data with heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from commitloom.functions.sql import MIN_LONG, exprs
from commitloom.operators.scan import (
    next_value,
    previous_value,
    running_sum,
    with_running_aggregates,
)


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. A broadcast hint on the other side still takes precedence.

    Spark estimates a stored table's size from its compressed files, so without the hint it would
    collect millions of keys on the driver to broadcast them on every iteration of a loop.
    """
    return df.hint("merge")


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join skewed rows to a table with one row per key, letting Spark split the skewed partitions.

    Adaptive query execution splits a skewed join only if its shuffles serve that join alone, which
    is not the case when ``lookup_df`` was just aggregated by the same key. Adding the key's hash
    to the join keys forces dedicated shuffles.
    """
    key_hash = f"xxhash64({', '.join(on)}) AS _key_hash"
    left = df.selectExpr("*", key_hash)
    right = lookup_df.selectExpr("*", key_hash)
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def count_events_in_spans(
    spans: DataFrame, events: DataFrame, key_col: str, span_id_cols: Sequence[str]
) -> DataFrame:
    """Count the events with the same key inside each span, without a range join.

    Events are ordered by ``(stamp, seq)``. A span runs from the millisecond ``from_ms``, inclusive,
    to ``(to_ms, to_seq)``, exclusive. Spans are deduplicated by key and ``span_id_cols``, which
    must be integer columns. Non-empty spans are returned with ``n_events`` and ``first_event``,
    the earliest event as a struct.

    Both endpoints of every span are sorted together with the key's events. The result is the
    difference between the running event counts at the endpoints, so the cost is linear however
    much the spans overlap.
    """
    tiebreakers = {f"tie_{column}": column for column in span_id_cols}
    endpoints = spans.filter("from_ms <= to_ms").selectExpr(
        key_col,
        "struct(*) AS span",
        f"stack(2, from_ms, {MIN_LONG}L, -1, to_ms, to_seq, 1) AS (at_ms, at_seq, side)",
        *(f"{column} AS {alias}" for alias, column in tiebreakers.items()),
    )
    event_points = events.selectExpr(
        key_col, "struct(*) AS event", "stamp AS at_ms", "seq AS at_seq", "2 AS side"
    )
    timeline = with_running_aggregates(
        union_by_name(endpoints, event_points).fillna(0, list(tiebreakers)),
        [key_col],
        ["at_ms", "at_seq", "side", *tiebreakers],
        distinct=True,
        n_before=running_sum("int(event IS NOT NULL)"),
        last_ms=previous_value("event.stamp"),
        next=next_value("event"),
    )
    # Either endpoint alone shows whether its span is empty, so drop empty spans before the shuffle.
    has_events = """CASE side
        WHEN -1 THEN next.stamp < span.to_ms OR next.stamp = span.to_ms AND next.seq < span.to_seq
        WHEN 1 THEN last_ms >= span.from_ms
    END"""
    return (
        timeline.filter(has_events)
        .groupBy("span")
        .agg(
            *exprs(
                "sum(side * n_before) AS n_events", "min_by(next, side) AS first_event"
            )
        )
        .select("span.*", "n_events", "first_event")
    )

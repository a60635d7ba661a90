"""Window functions over skewed groups that may be far too large for one task.

A window sends each group to a single task, and one account or transaction id can hold a third of
a log. ``with_running_aggregates`` range-partitions these hot groups into slices, runs the window
within each slice, and merges in one summary row from each of the group's other slices. Groups
that sampling shows to be of normal size use a regular window.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitloom.functions.sql import exprs
from commitloom.operators.slices import (
    SAMPLES_PER_SLICE,
    Position,
    compute_slice_boundaries,
    slice_index_sql,
)

SLICES_PER_CORE = 4
# With fewer slices than this, even a group holding a third of the rows is not worth splitting.
MIN_SLICES_TO_SAMPLE = 6


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following each row. Nulls are ignored."""

    function: str
    value: str
    inclusive: bool = False
    backward: bool = False

    def window(self, partition_by: Sequence[str], order_by: Sequence[str]) -> str:
        """Return SQL for the aggregate as a regular window function."""
        nulls_clause = "IGNORE NULLS" if self.function == "last" else ""
        frame_end = "CURRENT ROW" if self.inclusive else "1 PRECEDING"
        spec = f"{_window_spec_sql(partition_by, order_by, self.backward)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"{self.function}({self.value}) {nulls_clause} OVER ({spec})"

    def summary(self, order_by: Sequence[str]) -> str:
        """Return SQL for the partial aggregate of a whole slice."""
        if self.function != "last":
            return f"{self.function}({self.value})"
        agg_func = "min_by" if self.backward else "max_by"
        return f"{agg_func}({self.value}, if({self.value} IS NULL, NULL, struct({', '.join(order_by)})))"

    def merge(self, local: str, carry: str) -> str:
        """Return SQL that merges a slice-local aggregate with the carry from other slices."""
        return {
            "sum": f"coalesce({local} + {carry}, {local}, {carry})",
            "max": f"greatest({local}, {carry})",
            "last": f"coalesce({local}, {carry})",
        }[self.function]


def running_sum(value: str) -> RunningAggregate:
    """Return an aggregate for the cumulative sum, including the current row."""
    return RunningAggregate("sum", value, inclusive=True)


def max_before(value: str) -> RunningAggregate:
    """Return an aggregate for the maximum over all preceding rows."""
    return RunningAggregate("max", value)


def previous_value(value: str) -> RunningAggregate:
    """Return an aggregate for the last non-null value before the current row."""
    return RunningAggregate("last", value)


def next_value(value: str, inclusive: bool = False) -> RunningAggregate:
    """Return an aggregate for the next non-null value, counting the current row if ``inclusive``."""
    return RunningAggregate("last", value, inclusive, backward=True)


def with_running_aggregates(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    *,
    distinct: bool = False,
    prefer: Sequence[str] = (),
    like: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group, using the keyword names as column names.

    ``order_by`` must be non-null integer columns, unique within a group among rows that contribute
    a value. Null is a regular key in ``partition_by``, and an empty ``partition_by`` treats the
    whole table as one group.

    With ``distinct``, rows are deduplicated on the partition and order columns, keeping the row
    with the lowest ``prefer`` columns. This reuses the window's shuffle, so it is a cheap way to
    deduplicate a log.

    Hot groups are detected by sampling ``rows``. If ``rows`` is expensive to compute, pass a
    cheaper DataFrame with a similar distribution as ``like``.
    """
    group_hash = [f"xxhash64({', '.join(partition_by)})"] if partition_by else []
    boundaries = _find_hot_group_boundaries(
        rows if like is None else like, group_hash, order_by
    )
    if distinct and len(set(boundaries)) < len(boundaries):
        # Duplicates of a single key fill a whole slice and cannot be split, so deduplicate first.
        rows = deduplicate_by_key(rows, [*partition_by, *order_by], prefer)
    if partition_by and not boundaries:
        window_input = (
            _drop_ties(rows, partition_by, order_by, prefer, aggregates)
            if distinct
            else rows
        )
        return _with_window_aggregates(window_input, partition_by, order_by, aggregates)

    slice_key = [*partition_by, "_slice"]
    sliced = _assign_slices(rows, group_hash, order_by, boundaries)
    window_input = (
        _drop_ties(sliced, slice_key, order_by, prefer, aggregates)
        if distinct
        else sliced
    )
    duplicate_sensitive = prefer or any(
        agg.function == "sum" for agg in aggregates.values()
    )
    carries = _compute_slice_carries(
        window_input if duplicate_sensitive else sliced,
        partition_by,
        order_by,
        aggregates,
    )
    join_condition = F.expr(
        " AND ".join(f"{column} <=> _of_{column}" for column in slice_key)
    )
    merge_exprs = (
        f"{agg.merge(name, f'_far_{name}')} AS {name}"
        for name, agg in aggregates.items()
    )
    # Safe to broadcast: at most two hot slices per boundary, and MAX_SLICES caps the boundaries.
    return (
        _with_window_aggregates(window_input, slice_key, order_by, aggregates)
        .join(F.broadcast(carries), join_condition, "left")
        .selectExpr(*rows.columns, *merge_exprs)
    )


def deduplicate_by_key(
    rows: DataFrame, key_cols: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the lowest ``prefer`` columns per key, combining duplicates map-side."""
    preferred_row = f"min_by(struct({', '.join(rows.columns)}), struct({', '.join(prefer) or 0})) AS row"
    return rows.groupBy(*key_cols).agg(F.expr(preferred_row)).select("row.*")


def _find_hot_group_boundaries(
    rows: DataFrame, group_hash: list[str], order_by: Sequence[str]
) -> list[Position]:
    """Return the boundaries within hot groups, which are those that fill at least one slice.

    An ungrouped table always counts as hot.
    """
    if not group_hash:
        return compute_slice_boundaries(rows, order_by, min_rows=SAMPLES_PER_SLICE)
    boundaries = compute_slice_boundaries(
        rows, [*group_hash, *order_by], SLICES_PER_CORE, min_slices=MIN_SLICES_TO_SAMPLE
    )
    counts_by_group = Counter(boundary[0] for boundary in boundaries)
    return [boundary for boundary in boundaries if counts_by_group[boundary[0]] > 1]


def _assign_slices(
    rows: DataFrame,
    group_hash: list[str],
    order_by: Sequence[str],
    boundaries: list[Position],
) -> DataFrame:
    """Add each row's ``_slice``, which is null outside the hot groups."""
    slice_index = slice_index_sql([*group_hash, *order_by], boundaries)
    if not group_hash:
        return rows.selectExpr("*", f"{slice_index} AS _slice").repartitionById(
            len(boundaries) + 1, "_slice"
        )
    hot_hashes = ", ".join(sorted({f"{boundary[0]}L" for boundary in boundaries}))
    return rows.selectExpr(
        "*", f"if({group_hash[0]} IN ({hot_hashes}), {slice_index}, NULL) AS _slice"
    )


def _drop_ties(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    prefer: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Deduplicate on the partition and order columns, using a sort the aggregates can reuse."""
    backward = all(agg.backward for agg in aggregates.values())
    sort_key = f"struct({', '.join(order_by)})"
    is_tie = f"lag({sort_key}) OVER ({_window_spec_sql(partition_by, order_by, backward, prefer)}) <=> {sort_key}"
    return (
        rows.selectExpr("*", f"{is_tie} AS _is_tie")
        .filter("NOT _is_tie")
        .drop("_is_tie")
    )


def _with_window_aggregates(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window_exprs = (
        f"{agg.window(partition_by, order_by)} AS {name}"
        for name, agg in aggregates.items()
    )
    return rows.selectExpr("*", *window_exprs)


def _compute_slice_carries(
    sliced: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """For each hot slice, aggregate its group's preceding slices (following ones if backward)."""
    slice_key = [*partition_by, "_slice"]
    summary_exprs = (
        f"{agg.summary(order_by)} AS {name}" for name, agg in aggregates.items()
    )
    carry_exprs = (
        f"{replace(agg, value=name, inclusive=False).window(partition_by, ['_slice'])} AS _far_{name}"
        for name, agg in aggregates.items()
    )
    return (
        sliced.filter("_slice IS NOT NULL")
        .groupBy(*slice_key)
        .agg(*exprs(*summary_exprs))
        .selectExpr(
            *(f"{column} AS _of_{column}" for column in slice_key), *carry_exprs
        )
    )


def _window_spec_sql(
    partition_by: Sequence[str],
    order_by: Sequence[str],
    backward: bool,
    tiebreakers: Sequence[str] = (),
) -> str:
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    sort_exprs = [f"{column} DESC" if backward else column for column in order_by]
    return f"{partition_clause} ORDER BY {', '.join([*sort_exprs, *tiebreakers])}"

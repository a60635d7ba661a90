"""Find a log's rejected commits in parallel, with the same result as serial execution.

Each commit's outcome depends on which earlier commits were accepted, so dependency chains on a hot
key can span the whole log. Partitioning by key would send that key to a single task, and resolving
one dependency per Spark job would be far too slow. The log is range-partitioned by position instead:

1. Split the log into evenly sized slices of consecutive commits, regardless of their keys.
2. Validate each slice independently, assuming a last write for each of its keys.
3. Use a window over one row per key and slice to get the actual last writes from preceding slices,
   and revalidate the slices whose outcomes could change. In a time-ordered log, this only affects
   the keys of transactions that span a slice boundary.

Once no slice needs revalidation, each is consistent with its predecessors and, by induction, with
serial execution. Every pass finalizes at least the first pending slice. In practice a wrong
assumption only affects a few commits, so any number of slices converge in a few passes. If the
error keeps propagating on a hot key, ``chains`` supplies better assumptions. If those also fail,
each pass is limited to a small multiple of the slices finalized by the previous pass, which keeps
the total number of slice validations linear in the size of the log.
"""

import logging
import uuid
from bisect import bisect_left
from collections import Counter
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitloom.functions.sql import MIN_LONG
from commitloom.operators.chains import predict_inherited_writes
from commitloom.operators.joins import lookup, union_by_name
from commitloom.operators.scan import max_before
from commitloom.operators.slices import (
    Position,
    map_sorted_slices,
    compute_slice_boundaries,
    in_slices,
    slice_index_sql,
    collect_slice_ids,
)
from commitloom.operators.sweep import SWEEP_SCHEMA, sweep_in_pieces
from commitloom.sources.scratch import IterationState, materialize
from commitloom.sources.tables import empty_table

log = logging.getLogger(__name__)

_POSITION_COLUMNS = ("turn", "seq")

# No convergence after this many passes suggests a hot key with a long dependency chain.
PLAIN_PASSES = 3
# Later passes validate up to this many slices per slice finalized by the previous pass.
SLICES_PER_SETTLED = 3


def find_rejections(
    accesses: DataFrame,
    order_col: str,
    last_writes: DataFrame | None,
    exact_versions: bool = False,
) -> DataFrame:
    """Validate commits in (``order_col``, ``seq``) order; return each rejection's ``seq``, ``reason``.

    With ``exact_versions``, one wrong outcome makes all later reads of its keys look stale, so
    errors cascade. The log is therefore first validated under a relaxed rule that only requires
    reads not to be too old. For a consistent log, that already gives the final result.
    """
    checks, boundaries = _slice_checks(accesses, order_col)
    n_slices = len(boundaries) + 1
    can_prune = order_col == "commit_ms" and not exact_versions
    cross_slice_keys = (
        materialize(_find_cross_slice_keys(checks, boundaries))
        if boundaries and can_prune
        else None
    )
    fixpoint = _FixpointState(checks, n_slices, last_writes, cross_slice_keys)
    if exact_versions and n_slices > 2:
        fixpoint.settle(checks.withColumn("oldest_ok", F.expr("bigint(NULL)")))
    return (
        fixpoint.settle(checks, exact_versions)
        .filter("seq IS NOT NULL")
        .select("seq", "reason")
    )


class _FixpointState:
    """Intermediate results for each slice: its rejections and the inherited write per key.

    If ``cross_slice_keys`` is given, slices can only affect each other through those keys.
    """

    def __init__(
        self,
        checks: DataFrame,
        n_slices: int,
        last_writes: DataFrame | None,
        cross_slice_keys: DataFrame | None,
    ):
        self._n_slices = n_slices
        self._crossing = cross_slice_keys
        self._state = IterationState()
        self._found = empty_table(
            checks.sparkSession, f"{SWEEP_SCHEMA}, inherited BIGINT"
        )
        self._before_the_log = self._found
        if last_writes is not None:
            initial_writes = (
                lookup(
                    checks,
                    last_writes.select("account_key", "stamp"),
                    ["account_key"],
                    "inner",
                )
                .groupBy("slice", "account_key")
                .agg(F.max("stamp").alias("inherited"))
            )
            initial_writes = (
                materialize(initial_writes) if n_slices > 1 else initial_writes
            )
            self._found = union_by_name(self._found, initial_writes)
            self._before_the_log = initial_writes.selectExpr(
                "-1 AS slice", "account_key", "inherited AS written"
            )

    def settle(self, checks: DataFrame, exact_versions: bool = False) -> DataFrame:
        """Validate all slices, then revalidate those with wrong assumptions until convergence."""
        pending = batch = list(range(self._n_slices))
        for n_passes in count(1):
            log.info("Deciding %d of %d slices", len(batch), self._n_slices)
            results = self._sweep(checks, batch)
            if pending == [self._n_slices - 1]:
                # No other slice depends on the last slice's writes.
                self._found, pending = self._state.replace(results), []
            else:
                self._found = self._state.replace(self._with_inherited(results))
                pending = collect_slice_ids(self._misled())
            if not pending:
                return self._found
            n_finalized = max(1, bisect_left(batch, pending[0]))
            batch_size = (
                SLICES_PER_SETTLED * n_finalized
                if n_passes > PLAIN_PASSES
                else self._n_slices
            )
            has_long_chain = min(n_passes, self._n_slices - pending[0]) >= PLAIN_PASSES
            if (
                has_long_chain
                and batch_size > SLICES_PER_SETTLED
                and not exact_versions
            ):
                pending = self._look_ahead(checks, pending[0], batch_size)
            batch = pending[:batch_size]

    def _sweep(self, checks: DataFrame, slice_ids: list[int]) -> DataFrame:
        """Recompute the results of the given slices, assuming their current inherited writes."""
        in_batch = in_slices(slice_ids, self._n_slices)
        assumptions = self._found.filter("inherited IS NOT NULL").selectExpr(
            "slice", "account_key", "inherited AS assumed"
        )
        inputs = union_by_name(checks, assumptions).filter(in_batch)
        results = map_sorted_slices(
            inputs, self._n_slices, _POSITION_COLUMNS, sweep_in_pieces, SWEEP_SCHEMA
        )
        if self._crossing is not None:
            results = (
                lookup(
                    results,
                    self._crossing.withColumn("crosses", F.lit(True)),
                    ["account_key"],
                )
                .filter("crosses OR seq IS NOT NULL OR assumed IS NOT NULL")
                .drop("crosses")
            )
        return union_by_name(
            self._found.filter(~in_batch),
            results.selectExpr("*", "assumed AS inherited"),
        )

    def _with_inherited(self, results: DataFrame) -> DataFrame:
        """Set ``inherited`` for each slice and key to the last write from the preceding slices.

        Even a hot key has at most one row per slice here. Rejections have no key and pass through,
        partitioned by ``seq`` to avoid skew.
        """
        inherited = F.expr(
            max_before("written").window(["account_key", "seq"], ["slice"])
        )
        timeline = union_by_name(results, self._before_the_log)
        return timeline.withColumn("inherited", inherited).filter("slice >= 0")

    def _misled(self) -> DataFrame:
        """Return the wrong assumptions that may have changed a commit's outcome."""
        return self._found.filter("NOT inherited <=> assumed").filter(
            "least(inherited, assumed) < safe_from OR greatest(inherited, assumed) > safe_to"
        )

    def _look_ahead(
        self, checks: DataFrame, first_slice: int, batch_size: int
    ) -> list[int]:
        """Apply predicted inherited writes for hot keys and return the slice ids to revalidate."""
        keys = self._misled().select("account_key").distinct()
        in_range = f"slice >= {first_slice} AND slice < {first_slice + batch_size}"
        predictions = predict_inherited_writes(
            checks.filter(in_range), self._found.filter(in_range), keys
        )
        self._found = self._state.replace(
            self._found.join(predictions, ["account_key", "slice"], "left")
            .withColumn(
                "inherited",
                F.expr("if(seq IS NULL, coalesce(likely, inherited), NULL)"),
            )
            .drop("likely")
        )
        return collect_slice_ids(self._misled())


def _slice_checks(
    accesses: DataFrame, order_col: str
) -> tuple[DataFrame, list[Position]]:
    checks = accesses.filter("account_key IS NOT NULL").selectExpr(
        f"{order_col} AS turn",
        "seq",
        "commit_ms",
        "account_key",
        "oldest_ok",
        "newest_ok",
        "if(amount IS NULL, NULL, true) AS writes_if",
    )
    boundaries = compute_slice_boundaries(checks, _POSITION_COLUMNS)
    sliced = checks.selectExpr(
        "*", f"{slice_index_sql(_POSITION_COLUMNS, boundaries)} AS slice"
    )
    return _split_large_commits(sliced, boundaries), boundaries


def _find_cross_slice_keys(checks: DataFrame, boundaries: list[Position]) -> DataFrame:
    """Return the keys with an access that could conflict with a write from an earlier slice.

    Requires time-based boundaries. Writes from earlier slices are never later than the boundary,
    so they cannot conflict with an access that allows a write at that timestamp.
    """
    upper_bound_slice = slice_index_sql(
        ["least(newest_ok, commit_ms - 1)"], [b[:1] for b in boundaries]
    )
    return (
        checks.filter(f"{upper_bound_slice} < slice").select("account_key").distinct()
    )


def _split_large_commits(checks: DataFrame, boundaries: list[Position]) -> DataFrame:
    """Redistribute the reads of any commit whose read set is too large for one slice.

    Such a commit produces duplicate boundaries with empty slices between them, and its reads are
    hash-partitioned across those slices. A part that fails on a stale read signals this by writing
    a synthetic key, which the commit itself reads.
    """
    slice_counts = [
        f"{seq}L, {n}" for (_, seq), n in Counter(boundaries).items() if n > 1
    ]
    if not slice_counts:
        return checks
    shift_sql = f"pmod(hash(account_key), map({', '.join(slice_counts)})[seq])"
    with_shift = checks.selectExpr(
        "*", f"if(writes_if OR newest_ok IS NULL, 0, coalesce({shift_sql}, 0)) AS shift"
    )
    part_write = "part, commit_ms, false"
    commit_read = f"0, {MIN_LONG}L, NULL"
    synthetic_checks = (
        with_shift.filter("shift > 0")
        .select("turn", "seq", "commit_ms", "slice", F.col("shift").alias("part"))
        .distinct()
        .selectExpr(
            "* EXCEPT (part)",
            f"concat('{uuid.uuid4()}', seq) AS account_key",
            f"stack(2, {part_write}, {commit_read}) AS (shift, newest_ok, writes_if)",
        )
    )
    return (
        union_by_name(with_shift, synthetic_checks)
        .withColumn("slice", F.expr("slice - shift"))
        .drop("shift")
    )

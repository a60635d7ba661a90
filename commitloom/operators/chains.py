"""Predict writes to hot keys to speed up convergence when a wrong assumption keeps propagating.

When commits on a hot key arrive at a steady rate, which ones are accepted depends on the start of
the dependency chain, however far back. Validation would then converge by only one slice per pass.
Instead, each slice computes a transition table from any inherited last write of the key to its
resulting last write. Composing these tables propagates the chain through all slices at once.

Outcomes on all other keys are treated as final, so the results are only assumptions to validate.
"""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from commitloom.operators.joins import lookup
from commitloom.operators.slices import min_slice_rows
from commitloom.runtime import make_portable
from commitloom.sources.scratch import materialize

# A chain enters a slice at one of its first candidate commits. Past this limit, fall back to the
# slice's last computed write.
MAX_ENTRY_POINTS = 256
TRANSITION_SCHEMA = (
    "account_key STRING, slice INT, tolerates ARRAY<BIGINT>, leaves ARRAY<BIGINT>"
)


def predict_inherited_writes(
    checks: DataFrame, results: DataFrame, keys: DataFrame
) -> DataFrame:
    """Predict the write (``likely``) that each ``slice`` inherits for the hot keys in ``keys``."""
    min_writes = min_slice_rows(keys.sparkSession)
    writes = lookup(checks.filter("writes_if"), keys, ["account_key"], "left_semi")
    hot_keys = materialize(
        writes.groupBy("account_key").count().filter(f"count >= {min_writes}")
    )

    # A commit is a candidate writer of a key unless it was rejected because of another key.
    rejected = results.filter("seq IS NOT NULL").selectExpr(
        "seq", "reason", "account_key AS culprit"
    )
    transitions = (
        lookup(
            lookup(writes, hot_keys, ["account_key"], "left_semi"), rejected, ["seq"]
        )
        .filter("reason IS NULL OR culprit = account_key")
        .selectExpr("*", "least(newest_ok, commit_ms - 1) AS tolerates")
        .select("account_key", "slice", "turn", "seq", "commit_ms", "tolerates")
        .groupBy("account_key", "slice")
        .applyInArrow(make_portable(_compute_slice_transitions), TRANSITION_SCHEMA)
    )
    # Each key's group has only one row per slice.
    return (
        lookup(results.filter("seq IS NULL"), hot_keys, ["account_key"], "left_semi")
        .join(transitions, ["account_key", "slice"], "left")
        .groupBy("account_key")
        .applyInArrow(
            make_portable(_propagate_last_write),
            "account_key STRING, slice INT, likely BIGINT",
        )
    )


def _compute_slice_transitions(contenders: pa.Table) -> pa.Table:
    """Build the transition table for one key and slice.

    ``tolerates`` holds upper bounds on the inherited write and ``leaves`` the resulting last writes.
    After any write, the next accepted commit is the first one that does not conflict with it.
    """
    contenders = contenders.sort_by([("turn", "ascending"), ("seq", "ascending")])
    running_max = np.maximum.accumulate(contenders["tolerates"].to_numpy())
    upper_bounds, first_indices = np.unique(running_max, return_index=True)
    last_writes = contenders["commit_ms"].to_numpy()[first_indices]
    successors = np.searchsorted(upper_bounds, last_writes)
    for index in np.flatnonzero(successors < len(last_writes))[::-1]:
        last_writes[index] = last_writes[successors[index]]
    return pa.table(
        {
            "account_key": contenders["account_key"][:1],
            "slice": contenders["slice"][:1],
            "tolerates": [upper_bounds[:MAX_ENTRY_POINTS]],
            "leaves": [last_writes[:MAX_ENTRY_POINTS]],
        }
    )


def _propagate_last_write(slices: pa.Table) -> pa.Table:
    """Propagate one key's last write through the slices in order."""
    slices = slices.sort_by("slice")
    version = slices["inherited"][0].as_py()
    predictions = []
    for bounds, writes, fallback in zip(
        slices["tolerates"], slices["leaves"], slices["written"]
    ):
        predictions.append(version)
        upper_bounds = bounds.as_py() or []
        index = 0 if version is None else bisect_left(upper_bounds, version)
        if index < len(upper_bounds):
            version = writes[index].as_py()
        elif len(upper_bounds) == MAX_ENTRY_POINTS and fallback.is_valid:
            version = max(version, fallback.as_py())
    slice_keys = slices.select(["account_key", "slice"])
    return slice_keys.append_column("likely", pa.array(predictions, pa.int64()))

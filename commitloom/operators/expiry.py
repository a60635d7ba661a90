"""Sessionize READs that share a transaction id into transactions that expire at a deadline."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from commitloom.functions.sql import exprs
from commitloom.functions.time import floor_to
from commitloom.operators.joins import lookup, union_by_name
from commitloom.runtime import make_portable
from commitloom.sources.scratch import materialize

# Time range covered by one Spark bitmap, at one bit per millisecond.
BITMAP_MS = 32_768


def find_uncommitted_reads(reads: DataFrame, cleanup_ms: int) -> DataFrame:
    """Return the gathered READs not committed in time, with ``opened_ms`` and ``deadline_ms``.

    The first READ after a deadline starts a new transaction with the same id. If the reads before
    a COMMIT span more than one cleanup interval, their timestamps are aggregated into bitmaps (at
    most 11 MB per day, regardless of read count) to find all transaction starts in a single pass.
    """
    reads = reads.selectExpr("*", "struct(transaction_id, commit_seq) AS stretch")
    is_uncommitted = f"commit_ms IS NULL OR commit_ms > opened_ms + {cleanup_ms}"
    is_long_span = f"max(ts_ms) - min(ts_ms) > {cleanup_ms} AS is_long"
    spans = (
        reads.groupBy("stretch", "commit_ms")
        .agg(*exprs("min(ts_ms) AS opened_ms", is_long_span))
        .filter(is_uncommitted)
        .drop("commit_ms")
    )
    candidates = materialize(lookup(reads, spans, ["stretch"], "inner"))
    long_span_reads = candidates.filter("is_long").drop("opened_ms")

    # Bin the range join by cleanup interval. A transaction overlaps at most two bins, and a bin
    # overlaps at most two transactions.
    first_bin_sql = floor_to("opened_ms", cleanup_ms + 1)
    bins_sql = (
        f"explode(array({first_bin_sql}, {first_bin_sql} + {cleanup_ms + 1})) AS period"
    )
    transaction_starts = (
        long_span_reads.groupBy(
            "stretch", *exprs(f"{floor_to('ts_ms', BITMAP_MS)} AS from_ms")
        )
        .agg(*exprs(f"bitmap_construct_agg(pmod(ts_ms, {BITMAP_MS})) AS bitmap"))
        .selectExpr("*", f"{cleanup_ms}L AS cleanup_ms")
        .groupBy("stretch")
        .applyInArrow(
            make_portable(_find_transaction_starts),
            candidates.select("stretch", "opened_ms").schema,
        )
        .selectExpr("*", bins_sql)
    )
    binned_reads = long_span_reads.selectExpr(
        "*", f"{floor_to('ts_ms', cleanup_ms + 1)} AS period"
    )
    sessionized = lookup(
        binned_reads, transaction_starts, ["stretch", "period"], "inner"
    ).filter(
        f"ts_ms BETWEEN opened_ms AND opened_ms + {cleanup_ms} AND ({is_uncommitted})"
    )
    uncommitted = union_by_name(
        candidates.filter("NOT is_long"), materialize(sessionized)
    )
    return uncommitted.selectExpr("*", f"opened_ms + {cleanup_ms} AS deadline_ms")


def _find_transaction_starts(bitmaps: pa.Table) -> pa.Table:
    bitmaps, cleanup_ms, starts = (
        bitmaps.sort_by("from_ms"),
        bitmaps["cleanup_ms"][0].as_py(),
        [],
    )
    for from_ms, bitmap in zip(bitmaps["from_ms"].to_pylist(), bitmaps["bitmap"]):
        bits = np.unpackbits(
            np.frombuffer(bitmap.as_buffer(), np.uint8), bitorder="little"
        )
        timestamps = from_ms + np.flatnonzero(bits)
        starts = starts or [timestamps[0]]
        while starts[-1] + cleanup_ms < timestamps[-1]:
            starts.append(
                timestamps[timestamps.searchsorted(starts[-1] + cleanup_ms, "right")]
            )
    return pa.table(
        {"stretch": bitmaps["stretch"].take([0] * len(starts)), "opened_ms": starts}
    )

"""Slices are validated in chunks, and the results do not depend on chunk boundaries."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from commitloom import plans
from commitloom.operators import sweep
from commitloom.runtime import setting
from tests.building import commit, read, write_tables
from tests.comparing import collect_sorted_rows

SCHEMA = pa.schema(
    dict.fromkeys(
        ("turn", "seq", "commit_ms", "oldest_ok", "newest_ok", "assumed"), pa.int64()
    )
    | {"slice": pa.int32(), "account_key": pa.string(), "writes_if": pa.bool_()}
)


def accesses(start: int, end: int) -> pa.RecordBatch:
    """Build access rows for one commit per millisecond, each reading and writing 3 of 11 keys."""
    index = np.arange(start, end)
    columns = dict.fromkeys(("turn", "seq", "commit_ms"), index // 3)
    columns |= dict.fromkeys(("oldest_ok", "assumed"), pa.nulls(len(index), pa.int64()))
    columns |= {
        "newest_ok": index // 3 - 1 - index % 7,
        "slice": np.zeros(len(index), np.int32),
        "account_key": pa.array(index % 11).cast(pa.string()),
        "writes_if": index >= 0,
    }
    return pa.RecordBatch.from_pydict(columns, SCHEMA)


def count_sweep_rows(batches) -> Counter:
    result = pa.Table.from_batches(sweep.sweep_in_pieces(batches))
    return Counter(tuple(row.values()) for row in result.to_pylist())


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 7, 50])
def test_results_are_independent_of_chunk_boundaries(monkeypatch, batch_rows):
    initial_state = [
        {"slice": 0, "account_key": str(key), "assumed": key - 4} for key in range(8)
    ]
    table = pa.Table.from_batches(
        [pa.RecordBatch.from_pylist(initial_state, SCHEMA), accesses(0, 300)]
    )
    single_chunk_counts = count_sweep_rows(table.to_batches())
    assert 11 < single_chunk_counts.total() < 111
    monkeypatch.setattr(sweep, "PIECE_ROWS", 4)
    assert count_sweep_rows(table.to_batches(batch_rows)) == single_chunk_counts


def test_large_slice_uses_bounded_memory():
    batches = (accesses(start, start + 10_000) for start in range(0, 600_000, 10_000))
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = max(
        pa.total_allocated_bytes() - baseline_bytes
        for _ in sweep.sweep_in_pieces(batches)
    )
    assert peak_bytes < accesses(0, 600_000).nbytes / 10


def test_both_backfill_replays_run_in_chunks(spark, tmp_path, monkeypatch):
    original_sweep_slice = sweep.sweep_slice

    def sweep_with_row_limit(rows, *keys):
        if len(rows) > 20:
            raise MemoryError(len(rows))
        return original_sweep_slice(rows, *keys)

    monkeypatch.setattr(sweep, "PIECE_ROWS", 10)
    monkeypatch.setattr(sweep, "sweep_slice", sweep_with_row_limit)
    log = [read(2 * n, 1_000 * n, f"t{n}", "k") for n in range(100)]
    log += [commit(2 * n + 1, 1_000 * n + 1, f"t{n}", k=n) for n in range(100)]
    log += [read(200, 5, "late", "x"), commit(201, 6, "late", x=3)]
    data = write_tables(tmp_path, requests=log, balances=[])
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "5"):
        corrections_df = plans.backfill_late_requests(spark, data)
    assert collect_sorted_rows(corrections_df) == [("x", "INSERT", None, None, 3, 6)]

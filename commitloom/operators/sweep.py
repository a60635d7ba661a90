"""Executor-side validation of one slice of consecutive commits."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIN_TIMESTAMP = -(2**63)
MAX_TIMESTAMP = 2**63 - 1

SWEEP_SCHEMA = """
    slice INT, seq BIGINT, reason STRING,
    account_key STRING, assumed BIGINT, safe_from BIGINT, safe_to BIGINT, written BIGINT
"""
_SWEEP_ARROW_SCHEMA = pa.schema(
    {
        "slice": pa.int32(),
        "seq": pa.int64(),
        "reason": pa.string(),
        "account_key": pa.string(),
    }
    | dict.fromkeys(("assumed", "safe_from", "safe_to", "written"), pa.int64())
)

# Approximate number of access rows a task holds in memory at once, regardless of slice size.
PIECE_ROWS = 1 << 15


class _KeyState:
    """The only state carried between chunks of a slice: four timestamps per key seen so far."""

    def __init__(self) -> None:
        self.names = pa.chunked_array([], pa.string())
        self.assumed, self.last_write, self.safe_from, self.safe_to = np.empty(
            (4, 0), np.int64
        )

    def numbers(self, account_keys: pa.ChunkedArray) -> np.ndarray:
        """Return each key's index in the state arrays, appending entries for new keys."""
        encoded = account_keys.combine_chunks().cast(pa.string()).dictionary_encode()
        dict_indices = _to_filled_numpy(pc.index_in(self.names, encoded.dictionary), -1)
        state_indices = np.full(len(encoded.dictionary), -1)
        state_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_keys = encoded.dictionary.filter(state_indices < 0)
        state_indices[state_indices < 0] = len(self.names) + np.arange(len(new_keys))
        self.names = pa.chunked_array([*self.names.chunks, new_keys])
        self.assumed = np.append(self.assumed, np.full(len(new_keys), MIN_TIMESTAMP))
        self.last_write = np.append(
            self.last_write, np.full(len(new_keys), MIN_TIMESTAMP)
        )
        self.safe_from = np.append(
            self.safe_from, np.full(len(new_keys), MIN_TIMESTAMP)
        )
        self.safe_to = np.append(self.safe_to, np.full(len(new_keys), MAX_TIMESTAMP))
        return state_indices[encoded.indices.to_numpy()]

    def knowledge(self) -> Iterator[pa.Table]:
        """Yield the state in chunks, with one row per key."""
        for start in range(0, len(self.names), PIECE_ROWS):
            chunk = slice(start, start + PIECE_ROWS)
            assumed = self.assumed[chunk]
            last_write = self.last_write[chunk]
            yield pa.table(
                {
                    "account_key": self.names[chunk],
                    "assumed": pa.array(assumed, mask=assumed == MIN_TIMESTAMP),
                    "safe_from": self.safe_from[chunk],
                    "safe_to": self.safe_to[chunk],
                    "written": pa.array(last_write, mask=last_write == assumed),
                }
            )


def sweep_in_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Validate one slice in chunks. Rows must be sorted by ``turn`` and ``seq``, assumptions first.

    Each output row is a rejection or, if ``seq`` is null, the state of a key: its ``assumed`` last
    write, the range of last writes valid for every access that depends on that assumption, and
    the last timestamp ``written`` by the slice.
    """

    def to_output_batches(rows: pa.Table) -> list[pa.RecordBatch]:
        rows = rows.append_column("slice", pa.repeat(slice_id, len(rows)))
        tables = [_SWEEP_ARROW_SCHEMA.empty_table(), rows]
        return (
            pa.concat_tables(tables, promote_options="default")
            .combine_chunks()
            .to_batches()
        )

    keys = _KeyState()
    for chunk in _rebatch_by_commit(batches):
        slice_id = chunk["slice"][0].cast(pa.int32())
        yield from to_output_batches(sweep_slice(chunk, keys))
    for state_chunk in keys.knowledge():
        yield from to_output_batches(state_chunk)


def _rebatch_by_commit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows into chunks of about ``PIECE_ROWS`` without splitting a commit."""
    buffer = []
    for batch in filter(len, batches):
        if sum(map(len, buffer)) + len(batch) > PIECE_ROWS:
            last_seq = batch["seq"][-1]
            if split_index := (
                pc.index(batch["seq"], last_seq).as_py()
                if last_seq.is_valid
                else len(batch)
            ):
                yield pa.Table.from_batches([*buffer, batch[:split_index]])
                buffer, batch = [], batch[split_index:]
        buffer.append(batch)
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def sweep_slice(rows: pa.Table, keys: _KeyState | None = None) -> pa.Table:
    """Validate a slice's commits in order, resuming from the state in ``keys`` if provided.

    Each input row is an access, which writes its key if the commit's outcome equals ``writes_if``,
    or, if ``seq`` is null, the ``assumed`` last write of a key.

    Each output row is a rejection, with ``account_key`` set if exactly one key failed validation.
    """
    keys = keys or _KeyState()
    rows = rows.append_column("key", pa.array(keys.numbers(rows["account_key"])))
    assumptions = rows.filter(rows["seq"].is_null())
    key_indices = assumptions["key"].to_numpy()
    keys.assumed[key_indices] = keys.last_write[key_indices] = _to_filled_numpy(
        assumptions["assumed"], MIN_TIMESTAMP
    )
    accesses = rows.filter(rows["seq"].is_valid())
    if not len(accesses):
        return _SWEEP_ARROW_SCHEMA.empty_table().select(
            ["seq", "reason", "account_key"]
        )
    accesses = accesses.sort_by([("turn", "ascending"), ("seq", "ascending")])
    key_indices = accesses["key"].to_numpy()

    seq = accesses["seq"].to_numpy()
    commit_ms = accesses["commit_ms"].to_numpy()
    is_commit_start = np.r_[True, seq[1:] != seq[:-1]]

    def sum_in_commit(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.flatnonzero(is_commit_start), dtype=np.int64)

    def any_in_commit(flags: np.ndarray) -> np.ndarray:
        return sum_in_commit(flags) > 0

    has_read = any_in_commit(accesses["newest_ok"].is_valid().to_numpy())
    writes_if = _to_filled_numpy(accesses["writes_if"].cast(pa.int8()), -1)
    writes_if = np.where(has_read[np.cumsum(is_commit_start) - 1], writes_if, -1)
    oldest_ok = _to_filled_numpy(accesses["oldest_ok"], MIN_TIMESTAMP)
    newest_ok = _to_filled_numpy(accesses["newest_ok"], MAX_TIMESTAMP)
    max_versions = np.where(
        writes_if == 1, np.minimum(newest_ok, commit_ms - 1), newest_ok
    )

    last_write = keys.last_write
    is_commit_end = np.roll(is_commit_start, -1)
    observed_versions = np.fromiter(
        _iter_observed_versions(
            last_write,
            key_indices,
            oldest_ok,
            max_versions,
            writes_if,
            commit_ms,
            is_commit_end,
        ),
        np.int64,
    )

    is_stale = (observed_versions != MIN_TIMESTAMP) & (
        (observed_versions < oldest_ok) | (observed_versions > newest_ok)
    )
    has_write_conflict = (writes_if == 1) & (observed_versions >= commit_ms)
    failure_flags = pc.make_struct(
        ~has_read, any_in_commit(is_stale), any_in_commit(has_write_conflict)
    )
    reason = pc.case_when(failure_flags, "NO_READ", "STALE_READ", "WRITE_CONFLICT")
    failed = is_stale | has_write_conflict
    failed_indices = pa.array(
        sum_in_commit(failed * np.arange(len(key_indices))),
        mask=sum_in_commit(failed) != 1,
    )
    conflicting_keys = accesses["account_key"].take(failed_indices)
    rejections = pa.table(
        {"seq": seq[is_commit_start], "reason": reason, "account_key": conflicting_keys}
    )

    uses_assumption = observed_versions == keys.assumed[key_indices]
    np.maximum.at(
        keys.safe_from, key_indices[uses_assumption], oldest_ok[uses_assumption]
    )
    np.minimum.at(
        keys.safe_to, key_indices[uses_assumption], max_versions[uses_assumption]
    )
    return rejections.filter(pc.and_(reason.is_valid(), ~any_in_commit(writes_if == 0)))


def _iter_observed_versions(
    last_writes: np.ndarray, *access_columns: np.ndarray
) -> Iterator[int]:
    """Yield the version observed by each access, updating ``last_writes`` after each commit."""
    last_write = memoryview(last_writes)
    accepted, pending_writes = True, []
    for key, min_version, max_version, writes_if, commit_ms, is_commit_end in zip(
        *map(memoryview, access_columns)
    ):
        version = last_write[key]
        if not min_version <= version <= max_version and version != MIN_TIMESTAMP:
            accepted = False
        if writes_if >= 0:
            pending_writes.append((key, writes_if))
        if is_commit_end:
            for written_key, required_outcome in pending_writes:
                if required_outcome == accepted:
                    last_write[written_key] = commit_ms
            accepted, pending_writes = True, []
        yield version


def _to_filled_numpy(column: pa.ChunkedArray, default: int) -> np.ndarray:
    return column.fill_null(default).to_numpy()

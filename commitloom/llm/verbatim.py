"""Find word windows duplicated from an earlier document, without exploding to one row per word.

Each window's ``bucket`` is a single-value MinHash: the minimum hash of its shingles of about half
the window's width. Identical windows share a bucket regardless of position, and adjacent windows
usually do. Consecutive windows in the same bucket form a segment, and only segments are shuffled.

Bucket collisions are then verified. A segment that also occurs in an earlier document is a full
duplicate. When a bucket holds different segments, as at the ends of a shared passage, the first
occurrence of each distinct segment is exploded and compared window by window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitloom.functions.sql import MAX_LONG
from commitloom.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    rolling_hash,
    to_struct_array,
)
from commitloom.llm.frames import stored, with_texts
from commitloom.llm.texts import Words, text_udf
from commitloom.operators.joins import lookup
from commitloom.sources.scratch import materialize

SEGMENTS_TYPE = (
    "ARRAY<STRUCT<start: BIGINT, end: BIGINT, bucket: BIGINT, kind: BIGINT>>"
)
WINDOWS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT, window: BIGINT>>"
DOC_RANK = f"nvl(row_key.doc_id, {MAX_LONG})"


def segment_texts(
    words: Words, hashes: np.ndarray, line_offsets: np.ndarray, width: int
) -> pa.Array:
    """Split each text into segments, returned as ``SEGMENTS_TYPE``.

    ``words`` and ``hashes`` cover all lines; ``line_offsets`` gives the first line of each text.
    """
    word_offsets = words.offsets[line_offsets]
    text_starts = words.text_starts[line_offsets]
    n_windows = np.maximum(np.diff(word_offsets) - width + 1, 0)
    word_idx = concat_ranges(word_offsets[:-1], n_windows)
    text_idx = parent_row_indices(n_windows)
    hashes = np.pad(hashes, (0, width))
    shingle_size = width // 2 + 1
    buckets = _sliding_minimum(
        mix64(rolling_hash(hashes, shingle_size)), width - shingle_size + 1
    )[word_idx]

    is_boundary = np.ones(len(word_idx) + 1, bool)
    is_boundary[1:-1] = (np.diff(buckets) != 0) | (np.diff(text_idx) != 0)
    first_window = np.flatnonzero(is_boundary[:-1])
    last_window = np.flatnonzero(is_boundary[1:])
    base_offset = text_starts[text_idx[first_window]]
    segments = to_struct_array(
        start=words.starts[word_idx[first_window]] - base_offset,
        end=words.ends[word_idx[last_window] + width - 1] - base_offset,
        bucket=buckets[first_window].view(np.int64),
        kind=np.add.reduceat(
            mix64(rolling_hash(hashes, width)[word_idx]), first_window
        ).view(np.int64),
    )
    return to_list_array(
        first_window.searchsorted(lengths_to_offsets(n_windows)), segments
    )


@stored
def repeated_windows(
    stretches: DataFrame, documents: DataFrame, width: int
) -> DataFrame:
    """Return byte spans covering exactly the windows that also occur in a document with a lower id.

    ``stretches`` has one row per segment: the document's ``row_key`` and the ``SEGMENTS_TYPE``
    fields. Returns ``row_key``, ``start`` and ``end``; spans may overlap or repeat. Null ids sort
    last.
    """
    collisions = _find_bucket_collisions(stretches)
    distinct_segments = materialize(
        collisions.groupBy("bucket", "kind").agg(F.expr(f"min({DOC_RANK}) AS first"))
    )
    buckets = distinct_segments.groupBy("bucket").agg(
        F.expr("count(*) > 1 AS is_mixed")
    )
    classified = materialize(
        collisions.join(
            lookup(distinct_segments, buckets, ["bucket"], "inner"), ["bucket", "kind"]
        )
        .filter(f"is_mixed OR {DOC_RANK} > first")
        .selectExpr("row_key", "start", "end", f"{DOC_RANK} > first AS is_copy")
    )
    windows = _explode_windows(classified.filter("NOT is_copy"), documents, width)
    duplicate_windows = windows.join(
        _find_shared_keys(windows, "window"), "window"
    ).filter(f"{DOC_RANK} > first")
    span_columns = ("row_key", "start", "end")
    return (
        classified.filter("is_copy")
        .select(*span_columns)
        .unionByName(duplicate_windows.select(*span_columns))
    )


@stored
def _find_bucket_collisions(stretches: DataFrame) -> DataFrame:
    return stretches.join(_find_shared_keys(stretches, "bucket"), "bucket", "left_semi")


@stored
def _find_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return ``key`` values found in multiple documents, with the lowest rank as ``first``."""
    rank_ranges = rows.groupBy(key).agg(
        F.expr(f"min({DOC_RANK}) AS first"), F.expr(f"max({DOC_RANK}) AS last")
    )
    return rank_ranges.filter("first < last").drop("last")


@stored
def _explode_windows(
    stretches: DataFrame, documents: DataFrame, width: int
) -> DataFrame:
    """Explode segments into one row per window."""
    spans_by_doc = stretches.groupBy("row_key").agg(
        F.expr("collect_set(struct(start, end)) AS spans")
    )
    windows_udf = text_udf(partial(_extract_windows, width), WINDOWS_TYPE)
    texts = with_texts(materialize(spans_by_doc), documents)
    return texts.select("row_key", F.inline(windows_udf("text", "spans")))


def _extract_windows(width: int, texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    n_spans = spans.value_lengths().to_numpy()
    base_offset = words.text_starts[:-1].repeat(n_spans)
    start, end = (base_offset + field.to_numpy() for field in spans.flatten().flatten())
    first_word = words.starts.searchsorted(start)
    n_windows = words.starts.searchsorted(end) - first_word - width + 1
    word_idx, base_offset = concat_ranges(first_word, n_windows), base_offset.repeat(
        n_windows
    )
    windows = to_struct_array(
        start=words.starts[word_idx] - base_offset,
        end=words.ends[word_idx + width - 1] - base_offset,
        window=rolling_hash(words.hashes(), width)[word_idx].view(np.int64),
    )
    return to_list_array(
        lengths_to_offsets(n_windows)[lengths_to_offsets(n_spans)], windows
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values

"""Detect and remove benchmark contamination in a training corpus by n-gram matching.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Each
benchmark item is split into sliding windows of ``width`` words; a shorter item forms one window.
The window hashes are broadcast, each task looks up every window of its documents, and matches are
verified against the words to rule out hash collisions. The corpus is not shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitloom.llm.arrays import (
    parent_row_indices,
    concat_ranges,
    rolling_hash,
    to_struct_array,
)
from commitloom.llm.frames import DOC_ID, TEXT
from commitloom.llm.texts import (
    SPANS_TYPE,
    Words,
    make_fold_table,
    merge_spans,
    text_udf,
    remove_spans,
)
from commitloom.sources.scratch import IterationState

WINDOW_WORDS = 13
# A document is contaminated if at least 1 / WORDS_PER_HIT of its words match.
WORDS_PER_HIT = 20
# Benchmark text size per broadcast. The broadcast itself is about six times as large.
MAX_BENCHMARK_BYTES = 16 << 20

PUNCTUATION_FOLD_TABLE = make_fold_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
OVERLAP_TYPE = f"STRUCT<n_words: BIGINT, n_hit: BIGINT, item_ids: ARRAY<STRING>, spans: {SPANS_TYPE}>"
IS_CONTAMINATED = (
    f"overlap.n_hit > 0 AND {WORDS_PER_HIT} * overlap.n_hit >= overlap.n_words"
)


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Compute each document's overlap with a benchmark of ``item_id`` and ``text`` rows.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matching window), the sorted
    ``item_ids`` as strings, the byte ``spans`` of the matched words, and ``contaminated``.
    Null texts have no words, duplicate documents each produce a row, and an empty benchmark matches
    nothing. Item IDs are deduplicated; an item with a null ID can match but is not listed.
    Supported options are ``width`` and ``max_benchmark_bytes``.
    """
    overlaps_df = _scan_for_overlaps(
        documents.selectExpr(DOC_ID, TEXT), benchmark, **options
    )
    return overlaps_df.selectExpr(
        "row.doc_id", "overlap.*", f"{IS_CONTAMINATED} AS contaminated"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents that ``find_overlaps`` flags as contaminated, preserving all columns."""
    return (
        _scan_for_overlaps(documents, benchmark, **options)
        .filter(f"NOT ({IS_CONTAMINATED})")
        .select("row.*")
    )


def remove_overlaps(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove every matched word from ``text``, preserving all rows and columns."""
    cleaned_text = remove_spans("row.text", "overlap.spans")["text"]
    row = F.col("row").withField(
        "text", F.when(F.col("row.text").isNotNull(), cleaned_text)
    )
    return (
        _scan_for_overlaps(documents, benchmark, **options)
        .select(row.alias("row"))
        .select("row.*")
    )


def _scan_for_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Return each ``row`` with its ``overlap``, broadcasting large benchmarks in several passes."""
    sc = documents.sparkSession.sparkContext
    items_df = (
        benchmark.selectExpr("string(item_id) AS item_id", TEXT)
        .filter("text <> ''")
        .distinct()
    )
    n_bytes = items_df.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)))"
    ).first()[0]
    n_passes = math.ceil((n_bytes or 1) / max_benchmark_bytes)

    empty_overlap = "struct(0, 0, array(), array())"
    df = documents.selectExpr(
        "struct(*) AS row", f"CAST({empty_overlap} AS {OVERLAP_TYPE}) AS overlap"
    )
    state = IterationState()
    for pass_idx in range(n_passes):
        shard = items_df.filter(
            f"pmod(xxhash64(item_id, text), {n_passes}) = {pass_idx}"
        ).toArrow()
        windows = sc.broadcast(tuple(WindowSet.of(shard, width)))
        accumulate_udf = text_udf(partial(_accumulate_overlaps, windows), OVERLAP_TYPE)
        df = state.replace(df) if pass_idx else df
        df = df.withColumn("overlap", accumulate_udf("row.text", "overlap"))
    return df


class WindowSet(NamedTuple):
    """An index of benchmark windows sorted by hash, with a hash prefix table as a prefilter."""

    widths: list[int]
    occupied: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    """Each window's start and end offsets in ``text``, and its item's index in ``item_ids``."""
    text: bytes
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, width: int) -> "WindowSet":
        words = Words(items["text"].combine_chunks(), PUNCTUATION_FOLD_TABLE)
        item_widths = np.minimum(words.counts, width)
        n_windows = np.where(words.counts, words.counts - item_widths + 1, 0)
        item_idx = parent_row_indices(n_windows)
        starts = concat_ranges(words.offsets[:-1], n_windows)
        widths = item_widths[item_idx]
        distinct_widths = np.unique(widths).tolist()

        word_hashes = words.hashes()
        hashes = np.empty(len(starts), np.uint64)
        for size in distinct_widths:
            hashes[widths == size] = rolling_hash(word_hashes, size)[
                starts[widths == size]
            ]
        occupied = np.zeros(max(1 << 20, 4 << len(hashes).bit_length()), bool)
        occupied[_hash_prefixes(hashes, occupied)] = True

        text, offsets = words.joined()
        locations = np.column_stack(
            (offsets[starts], offsets[starts + widths], item_idx)
        ).astype(np.int32)
        order = np.argsort(hashes)
        item_ids = items["item_id"].to_pylist()
        return cls(
            distinct_widths, occupied, hashes[order], locations[order], text, item_ids
        )

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the input hashes that match an indexed window's hash."""
        prefix_hits = np.flatnonzero(
            self.occupied[_hash_prefixes(hashes, self.occupied)]
        )
        nearest = self.hashes.take(
            self.hashes.searchsorted(hashes[prefix_hits]), mode="clip"
        )
        return prefix_hits[nearest == hashes[prefix_hits]]

    def holders(self, window_hash: np.uint64, window: bytes) -> set[str | None]:
        """Return the IDs of the items that contain ``window``, excluding hash collisions."""
        lo, hi = (
            self.hashes.searchsorted(window_hash, side) for side in ("left", "right")
        )
        return {
            self.item_ids[item_idx]
            for start, end, item_idx in self.places[lo:hi].tolist()
            if self.text[start:end] == window
        }


def _hash_prefixes(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (hashes >> 65 - len(table).bit_length()).view(np.int64)


def _find_window_matches(
    words: Words, windows: WindowSet
) -> Iterator[tuple[int, int, int, frozenset]]:
    """Yield the row index, first and last word indices, and item IDs of each verified match."""
    word_hashes = words.hashes()
    row_indices = parent_row_indices(words.counts)
    text, offsets = words.joined()
    match_cache: dict[bytes, frozenset] = {}
    for width in windows.widths:
        hashes = rolling_hash(word_hashes, width)
        candidates = windows.candidates(hashes)
        for first in candidates[
            row_indices[candidates] == row_indices[candidates + width - 1]
        ].tolist():
            window = text[offsets[first] : offsets[first + width]]
            if window not in match_cache:
                match_cache[window] = frozenset(windows.holders(hashes[first], window))
            if match_cache[window]:
                yield int(row_indices[first]), first, first + width - 1, match_cache[
                    window
                ]


def _accumulate_overlaps(
    windows: Broadcast, texts: pa.Array, overlaps: pa.StructArray
) -> pa.Array:
    """Merge the matches for one benchmark shard into the overlaps from previous passes."""
    words = Words(texts, PUNCTUATION_FOLD_TABLE)
    new_spans = defaultdict(list)
    new_items = defaultdict(set)
    for row, first, last, items in _find_window_matches(
        words, WindowSet(*windows.value)
    ):
        text_start = words.text_starts[row]
        new_spans[row].append(
            (words.starts[first] - text_start, words.ends[last] - text_start)
        )
        new_items[row].add(items)

    _, n_hit, item_ids, spans = (field.to_pylist() for field in overlaps.flatten())
    spans = [
        [(span["start"], span["end"]) for span in row_spans] for row_spans in spans
    ]
    for row, matched_spans in new_spans.items():
        spans[row] = merge_spans(matched_spans + spans[row])
        item_ids[row] = sorted(set(item_ids[row]).union(*new_items[row]) - {None})
        n_hit[row] = np.diff(
            words.starts.searchsorted(spans[row] + words.text_starts[row])
        ).sum()
    return to_struct_array(
        n_words=words.counts,
        n_hit=pa.array(n_hit, pa.int64()),
        item_ids=pa.array(item_ids, overlaps.field("item_ids").type),
        spans=pa.array(spans, overlaps.field("spans").type),
    )

"""Tests for benchmark decontamination, including benchmarks too large for a single broadcast."""

import numpy as np
import pyarrow as pa

from commitloom.llm.decontamination import (
    WindowSet,
    remove_overlaps,
    drop_contaminated,
    find_overlaps,
)
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, make_text, table

BENCHMARK_ITEMS = [(f"item {n}", make_text(n, 10 + 3 * n)) for n in range(6)]
TEXT_WITH_EMBEDDED_ITEM = f"{make_text('before', 300)} <{BENCHMARK_ITEMS[0][1]}> é"
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (1, TEXT_WITH_EMBEDDED_ITEM),
    (2, f"Ä {BENCHMARK_ITEMS[2][1]}; {BENCHMARK_ITEMS[3][1].upper()}. Ö"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, "item_id STRING, text STRING", items)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    input_df = documents(spark, ROWS)
    clean_df = drop_contaminated(input_df, benchmark(spark))
    assert collect_sorted_rows(clean_df) == [
        row for row in collect_sorted_rows(input_df) if row[0] != 2
    ]
    assert drop_contaminated(input_df, benchmark(spark, [])).count() == len(ROWS)


def test_removes_overlapping_spans_and_preserves_other_text(spark):
    clean_df = remove_overlaps(documents(spark, ROWS), benchmark(spark))
    assert clean_df.columns == documents(spark, []).columns
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == sort_rows(
        [*EDGE_CASE_DOCUMENTS, (1, f"{make_text('before', 300)} <> é"), (2, "Ä ; . Ö")]
    )


def test_batched_benchmark_matches_single_broadcast(spark):
    words = make_text("long", 40).split()
    items = [
        *BENCHMARK_ITEMS,
        *((f"part {n}", " ".join(words[n : n + 15])) for n in range(0, 25, 4)),
    ]
    input_df = documents(spark, [*ROWS, (3, " ".join(words))])
    unbatched_rows = collect_sorted_rows(
        find_overlaps(input_df, benchmark(spark, items))
    )
    batched_df = find_overlaps(
        input_df, benchmark(spark, items), max_benchmark_bytes=600
    )
    assert collect_sorted_rows(batched_df) == unbatched_rows
    assert (3, 40, 39) in [row[:3] for row in unbatched_rows]


def test_hash_collision_is_not_a_match():
    windows = WindowSet.of(pa.table({"item_id": ["a"], "text": ["Two words"]}), 13)
    (window_hash,) = windows.hashes
    assert windows.candidates(np.array([window_hash + 1, window_hash])).tolist() == [1]
    assert windows.holders(window_hash, b"two words ") == {"a"}
    assert windows.holders(window_hash, b"two worms ") == set()

"""Tests that chunks preserve the tokenizer's IDs and that packings are valid and denser than best fit."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from commitloom.llm.genetic import Island
from commitloom.llm.packing import pack_pieces, build_sequences
from commitloom.llm.queries import read_corpus_table, packed_documents
from commitloom.llm.tokens import WordTokenizer, tokenize_into_pieces
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, make_text, table

TOKENIZER_JSON = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
    encoding="utf-8"
)
PLAIN = Tokenizer.from_str(TOKENIZER_JSON)
BY_WORD = WordTokenizer(TOKENIZER_JSON)
FRAGMENTS = [*" \n\t\r\x1c\x85\xa0  　'é1.<\x7f", "\n\n", "the", "'s", "<|endoftext|>"]


def expected_chunks(rows, max_tokens=2048):
    for doc_id, text in rows:
        ids = PLAIN.encode(text or "", add_special_tokens=False).ids + [0]
        end_offsets = range(
            len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens
        )
        for chunk_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def get_sequence_lengths(packed_df) -> list[int]:
    """Return the sorted sequence lengths, asserting that no sequence has gaps or overlaps."""
    end_offsets = {}
    for row in packed_df.fillna(0, "length").orderBy("offset", "length").collect():
        assert row.offset == end_offsets.get(row.sequence_id, 0)
        end_offsets[row.sequence_id] = row.offset + row.length
    return sorted(end_offsets.values())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_word_tokenizer_matches_reference_token_ids(texts):
    ((_, ids, offsets),) = BY_WORD.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        PLAIN.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_packs_all_sample_tokens_into_near_minimal_sequence_count(spark, samples):
    data_dir = str(samples / "sf0.001")
    packed_df = packed_documents(spark, data_dir)
    rows = collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == sort_rows(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_chunks(rows)
    )
    lengths = get_sequence_lengths(packed_df)
    assert lengths[-1] == 2048 and len(lengths) < sum(lengths) / 2048 + 2


def test_edge_case_documents_round_trip_through_sequences(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, " a" * 63),
        (2, " a" * 64),
        (3, " a" * 127),
        (4, make_text(4, 3_000)),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), max_tokens=64), 64, shard_pieces=5
    )
    ids_by_sequence = {
        row.sequence_id: row.ids for row in build_sequences(packed_df).collect()
    }
    actual_chunks = (
        (*row[:4], ids_by_sequence[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    )
    assert sort_rows(actual_chunks) == sort_rows(expected_chunks(rows, 64))
    assert max(map(len, ids_by_sequence.values())) == 4 * 64


def test_packs_any_dataframe_with_length_column(spark):
    rows = [(length, 7) for length in (None, 0, 4, 4, 6, 6, 10, 25)]
    input_df = table(spark, "length INT, offset INT", rows)
    packed_df = pack_pieces(input_df, capacity=10)
    assert packed_df.columns == [*input_df.columns, "sequence_id"]
    assert get_sequence_lengths(packed_df) == [
        10,
        10,
        10,
        25,
    ] and packed_df.count() == len(rows)


def test_crossover_injects_full_bins_and_reinserts_displaced_items():
    island = Island(np.array([6, 4, 7, 3, 5, 5]), 10, [1])
    recipient = np.array([0, 1, 2, 0, 1, 3])
    donor = np.array([0, 0, 1, 1, 2, 2])
    bin_loads = np.bincount(island.crossover(recipient, donor), [6, 4, 7, 3, 5, 5])
    assert bin_loads.max() == 10 and bin_loads.sum() == 30 and bin_loads.min() > 0


def test_evolution_improves_on_initial_population_for_triplets():
    rng = np.random.default_rng(2)
    first = rng.integers(380, 490, 60)
    second = rng.integers(251, (1000 - first) // 2)
    lengths = np.r_[first, second, 1000 - first - second]
    island = Island(lengths, 1000, [0])
    initial_population = island.founders()
    best, *_ = island.evolve(initial_population, 300)
    assert np.bincount(best, lengths).max() <= 1000
    assert island.cost(best) < min(map(island.cost, initial_population))
    assert best.max() + 1 <= 62 < initial_population[0].max()

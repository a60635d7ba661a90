"""Tests that signatures estimate the probability Jaccard index and that clusters match brute force."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from commitloom.llm.frames import row_key
from commitloom.llm.minhash import Bands, minhash, prob_minhash
from commitloom.llm.near_dedup import WEIGHTED_JACCARD, near_duplicate_classes
from commitloom.llm.shingles import ShingleSets, SimilarityConfig
from commitloom.llm.similar_classes import similar_classes
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    brute_force_components,
    documents,
    replace_words,
    make_text,
    get_shingles,
)


def weights_of(text) -> dict:
    return {
        shingle: 1 + math.log(count)
        for shingle, count in Counter(get_shingles(text)).items()
    }


def probability_jaccard(x: dict, y: dict) -> float:
    return sum(
        1
        / sum(
            max(x.get(key, 0) / x[shared_key], y.get(key, 0) / y[shared_key])
            for key in x | y
        )
        for shared_key in x.keys() & y.keys()
    )


def is_similar(x: dict, y: dict) -> bool:
    if {*x.values(), *y.values()} == {1}:
        return 5 * len(x.keys() & y.keys()) >= 4 * len(x | y)
    return probability_jaccard(x, y) >= 0.8


def expected_clusters(rows):
    for component in brute_force_components(
        [weights_of(text) for _, text in rows], is_similar
    ):
        ids = sorted(
            (rows[index][0] for index in component),
            key=lambda doc_id: (doc_id is None, doc_id),
        )
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("ab"), max_size=30).map(" ".join),
        min_size=2,
        max_size=2,
    )
)
def test_similarity_matches_reference_and_respects_upper_bound(texts):
    sets = WEIGHTED_JACCARD.sets_of_texts(pa.array(texts))
    expected = probability_jaccard(*map(weights_of, texts))
    assert sets.similarity(0, 1) == pytest.approx(expected)
    assert sets.upper_bounds()[0, 1] >= expected - 1e-9


@pytest.mark.parametrize("size", [2, 30, 3_000])
def test_prob_minhash_estimates_weighted_similarity(size):
    weights = np.random.default_rng(size).exponential(size=2 * size) ** 2
    sets = ShingleSets(
        np.arange(3) * size, np.tile(np.arange(size, dtype=np.uint64), 2), weights
    )
    first, second = prob_minhash(sets, 4_096)
    assert np.mean(first == second) == pytest.approx(sets.similarity(0, 1), abs=0.025)
    assert (prob_minhash(sets.part(1, 2), 4_096) == second).all()


@pytest.mark.parametrize("signatures", [minhash, prob_minhash])
def test_tuned_bands_meet_target_recall_at_threshold(signatures):
    pairs = [
        text
        for n in range(2_000)
        for text in (make_text(n, 49), replace_words(make_text(n, 49), 20))
    ]
    sets = SimilarityConfig().sets_of_texts(pa.array(pairs))
    bands = Bands.tuned(0.8, 0.99, 64)
    assert sets.similarity(0, 1) == pytest.approx(0.8)
    banded = signatures(sets, bands.n_hashes).reshape(-1, 2, bands.count, bands.rows)
    assert (banded[:, 0] == banded[:, 1]).all(axis=2).any(axis=1).mean() >= 0.985


def test_clusters_match_brute_force(spark):
    rng = Random(1)
    base = make_text("base", 120)
    passage = make_text("passage", 100)
    texts = [
        replace_words(base, *rng.sample(range(120), rng.randint(1, 4)))
        for _ in range(60)
    ]
    texts += [
        replace_words(make_text("chain", 120), *range(0, 6 * n, 6))
        for n in range(0, 20, 2)
    ]
    texts += [f"{make_text(n, rng.randint(5, 40))} {passage}" for n in range(40)]
    texts += [
        make_text("tie", 49),
        replace_words(make_text("tie", 49), 20),
        replace_words(make_text("miss", 48), 20),
    ]
    texts += [
        make_text("miss", 48),
        "Few words",
        "few  WORDS",
        "a b " * 99,
        "a b " * 98 + "a c",
    ]
    texts += [make_text("copy", 30)] * 70
    rng.shuffle(texts)
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts), (None, make_text("copy", 30))]
    clusters_df = near_duplicate_classes(documents(spark, rows), block_items=4).drop(
        "row_key"
    )
    assert collect_sorted_rows(clusters_df) == sort_rows(expected_clusters(rows))


def test_finds_all_similar_pairs_in_oversized_bucket(spark):
    texts = [make_text(n, 60) for n in range(30)] + [
        replace_words(make_text(n, 60), 7) for n in range(0, 30, 3)
    ]
    texts += [make_text("long", 200_000), replace_words(make_text("long", 200_000), -1)]
    input_df = documents(spark, list(enumerate(texts)))
    sketches_df = input_df.select(row_key(), "doc_id", "text").selectExpr(
        "row_key",
        "0L AS start",
        "octet_length(text) AS end",
        "xxhash64(text) AS item",
        "1 AS size",
        "array(0L) AS buckets",
    )
    duplicates_df = similar_classes(
        sketches_df, input_df, SimilarityConfig(), block_items=3
    ).filter("place <> first")
    assert collect_sorted_rows(
        duplicates_df.selectExpr("row_key.doc_id", "first.row_key.doc_id AS first")
    ) == [
        *((30 + n, 3 * n) for n in range(10)),
        (41, 40),
    ]

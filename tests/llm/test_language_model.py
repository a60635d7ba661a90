"""Tests that the sharded, compressed model matches the scores of a reference Kneser-Ney model."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from commitloom.llm import language_model
from commitloom.llm.elias_fano import EliasFano, encode
from commitloom.llm.language_model import score, train_and_score
from commitloom.llm.packets import PacketRouter, pack, unpack
from commitloom.llm.queries import language_model_scores
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, words_of

COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")
INTEGERS = st.lists(st.integers(0, 50) | st.integers(0, 10**6) | st.integers(0, 2**62))


def get_trigrams(text):
    tokens = [None, None, *words_of(text), None]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def quantize_log_probability(probability: float) -> float:
    return round(16 * math.log10(probability)) / 16


class ReferenceModel:
    def __init__(self, texts):
        self.counts = Counter(
            trigram for text in texts for trigram in get_trigrams(text)
        )
        self.words = Counter(word for *_, word in self.counts.elements())
        self.counts.update([trigram[1:] for trigram in self.counts])
        self.kinds = Counter(ngram[:-1] for ngram in self.counts)
        self.totals = Counter(ngram[:-1] for ngram in self.counts.elements())

    def add_one(self, word) -> float:
        return (self.words[word] + 1) / (self.words.total() + len(self.words) + 1)

    def backoff(self, context) -> float:
        return (
            0.75 * self.kinds[context] / self.totals[context]
            if context in self.kinds
            else 1
        )

    def probability(self, ngram) -> float:
        if len(ngram) == 1:
            return 10 ** quantize_log_probability(self.add_one(*ngram))
        discounted = (self.counts[ngram] - 0.75) / self.totals[ngram[:-1]]
        return discounted + self.backoff(ngram[:-1]) * self.probability(ngram[1:])

    def log10(self, ngram) -> float:
        if len(ngram) == 1 or ngram in self.counts:
            return quantize_log_probability(self.probability(ngram))
        return quantize_log_probability(self.backoff(ngram[:-1])) + self.log10(
            ngram[1:]
        )

    def row(self, doc_id, text) -> tuple:
        trigrams = get_trigrams(text)
        n_known = sum(word in self.words for *_, word in trigrams)
        base_score = math.fsum(math.log10(self.add_one(word)) for *_, word in trigrams)
        return (
            doc_id,
            len(trigrams),
            n_known,
            self.words.total(),
            base_score,
            sum(map(self.log10, trigrams)),
        )


def make_skewed_text(seed: int, n_phrases: int) -> str:
    """Generate text in which one unigram and one bigram are far more frequent than the rest."""
    rng = Random(seed)
    phrases = ("The", "of the", f"w{int(rng.paretovariate(0.5))}")
    return " ".join(
        rng.choice([*phrases, f"w{int(rng.paretovariate(0.5))}"])
        for _ in range(n_phrases)
    )


@settings(deadline=None)
@given(INTEGERS, INTEGERS)
def test_elias_fano_indexing_and_search_match_numpy(values, targets):
    values, targets = np.sort(np.array(values, np.int64)), np.array(
        targets + values, np.int64
    )
    sequence = EliasFano(encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert sequence.successor(targets).tolist() == values.searchsorted(targets).tolist()


def test_elias_fano_is_compact():
    values = np.random.default_rng(0).integers(0, 64, 100_000).cumsum()
    assert 8 * len(encode(values)) < len(values) * (2 + math.log2(32) + 0.1)


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_packets_round_trip(values):
    column = np.array(values, np.int64)
    assert unpack(pack(column, column % 300)).tolist() == [
        values,
        [v % 300 for v in values],
    ]


def test_multi_hop_routing_delivers_packets_to_correct_addresses(spark):
    router = PacketRouter(50, fan_out=4)
    values = np.arange(1_000)
    sent = pa.Table.from_batches(
        router.send(chunk % 50, chunk) for chunk in np.split(values, 5)
    )
    assert len(sent) == 5 * 4
    delivered = router.deliver(spark.createDataFrame(sent)).collect()
    actual = [
        (value, row.address) for row in delivered for value in unpack(row.packet)[0]
    ]
    assert sorted(actual) == [(value, value % 50) for value in values]


def test_trained_and_reloaded_models_match_reference_scores(spark, tmp_path):
    rows = [*EDGE_CASE_DOCUMENTS, *((n, make_skewed_text(n, 3 * n)) for n in range(40))]
    is_training = F.col("doc_id") % 4 != 1
    model_dir = str(tmp_path / "model")
    reference = ReferenceModel(
        text
        for doc_id, text in rows
        if doc_id is not None and math.fmod(doc_id, 4) != 1
    )
    scored_df = train_and_score(
        documents(spark, rows), is_training, model_dir, shard_tokens=150
    )
    assert len(list((tmp_path / "model").glob("trie-*"))) > 10
    assert_same_rows(
        collect_sorted_rows(scored_df.select(*COLUMNS)),
        [reference.row(*row) for row in rows],
    )

    new_rows = [(1, make_skewed_text(99, 20_000)), (2, "never seen before")]
    scored_df = score(documents(spark, new_rows), model_dir)
    assert_same_rows(
        collect_sorted_rows(scored_df.select(*COLUMNS)),
        [reference.row(*row) for row in new_rows],
    )


def test_costs_have_one_typed_row_per_document(spark, tmp_path, monkeypatch):
    original_costs = language_model._costs
    captured_costs = []

    def spy_costs(*args):
        costs_df = original_costs(*args)
        captured_costs.extend(row.cost for row in costs_df.collect())
        return costs_df

    monkeypatch.setattr(language_model, "_costs", spy_costs)
    input_df = documents(spark, [(n, make_skewed_text(n, 50)) for n in range(5)])
    scored_df = train_and_score(
        input_df, F.lit(True), str(tmp_path / "model"), shard_tokens=100
    )
    assert len(captured_costs) == 5 and sorted(captured_costs) == sorted(
        -16 * row.score for row in scored_df.collect()
    )


def test_task_emits_one_partial_cost_per_document_regardless_of_shard_count(
    spark, tmp_path, monkeypatch
):
    input_df = documents(spark, [(n, make_skewed_text(n, 200)) for n in range(5)])
    partial_cost_counts = []
    original_map_in_arrow = type(input_df).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        if getattr(func, "__name__", None) == "answer":
            (batch,) = func(df.toArrow().to_batches())
            partial_cost_counts.append(len(batch["costs"].flatten()))
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(input_df), "mapInArrow", spy_map_in_arrow)
    train_and_score(input_df, F.lit(True), str(tmp_path / "model"), shard_tokens=50)
    assert len(list((tmp_path / "model").glob("trie-*"))) > 20
    assert sum(partial_cost_counts) == 5


def test_trigram_outperforms_unigram_on_held_out_documents(spark, samples):
    held_out_df = language_model_scores(spark, str(samples / "sf0.001")).filter(
        "held_out"
    )
    trigram_score, unigram_score = held_out_df.selectExpr(
        "sum(score)", "sum(base_score)"
    ).first()
    assert unigram_score < trigram_score < 0


@pytest.mark.parametrize("rows", [[], [(1, "two words")]])
def test_scores_are_zero_without_training_data(spark, tmp_path, rows):
    scored_df = train_and_score(
        documents(spark, rows), F.lit(False), str(tmp_path / "model")
    )
    assert collect_sorted_rows(scored_df.select(*COLUMNS)) == [
        (1, 3, 0, 0, 0, 0)
    ] * len(rows)

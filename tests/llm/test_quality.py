"""Tests for the byte-level quality model: gradients, input coverage and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from commitloom.llm import quality
from commitloom.llm.byte_network import (
    FILTER_BYTES,
    PADDING_BYTE,
    ByteNetwork,
    chunk_texts,
)
from commitloom.llm.quality import filter_by_quality, train_quality_model, quality_score
from commitloom.llm.queries import read_corpus_table, quality_scores
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, make_text, table

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def make_low_quality_text(seed: int, n_words: int) -> str:
    """Generate deliberately corrupted text for these tests."""
    return make_text(seed, n_words).replace(" ", " $$$ ")


def test_predicts_held_out_labels(spark, samples):
    data_dir = str(samples / "sf0.1")
    labeled_df = quality_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labeled_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert pass_rate_by_label[1] >= 0.99 and pass_rate_by_label[0] <= 0.1


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    initial_network = ByteNetwork.untrained(0.5, rng)
    network = ByteNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in initial_network)
    )
    chunks, counts = chunk_texts(
        pa.array([make_text(1, 80), make_low_quality_text(2, 5)])
    )
    gradient = network.gradient(chunks, counts, np.array([1, 0]))

    def compute_loss(**overrides):
        positive_score, negative_score = network._replace(**overrides).probabilities(
            chunks, counts
        )
        return -np.log(positive_score * (1 - negative_score)) / 2

    for name, weights in network._asdict().items():
        step = rng.normal(0, 1e-7, weights.shape)
        loss_delta = compute_loss(**{name: weights + step}) - compute_loss(
            **{name: weights - step}
        )
        assert loss_delta == pytest.approx(
            2 * np.sum(getattr(gradient, name) * step), rel=1e-3, abs=0
        )


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 496, 497, 3_000])
def test_chunks_cover_every_window_of_source_text(length):
    text = make_text(1, 600).encode()[:length]
    chunks, counts = chunk_texts(pa.array(["!", text.decode(), "?"]))
    text_chunks = [bytes(chunk).rstrip(bytes([PADDING_BYTE])) for chunk in chunks[1:-1]]
    assert counts.tolist() == [1, len(text_chunks), 1] and all(
        chunk in text for chunk in text_chunks
    )
    assert all(
        any(text[i : i + FILTER_BYTES] in chunk for chunk in text_chunks)
        for i in range(length)
    )


def test_model_handles_edge_cases_and_scores_full_text(spark):
    examples = [
        (n, make_text(n, 60) if n % 2 else make_low_quality_text(n, 60))
        for n in range(40)
    ]
    labels = [(n, n % 2) for n in range(40)] * 2 + [
        (None, 1),
        (1, None),
        (-1, 1),
        (999, 0),
    ]
    network = train_quality_model(
        documents(spark, examples * 2 + EDGE_CASE_DOCUMENTS),
        table(spark, LABEL_SCHEMA, labels),
        n_steps=80,
    )
    long_documents = [
        (1, make_text(1, 9_000) + make_low_quality_text(1, 150_000)),
        (2, make_low_quality_text(2, 9_000) + make_text(2, 150_000)),
    ]
    input_df = documents(spark, [*EDGE_CASE_DOCUMENTS, *long_documents])
    filtered_df = filter_by_quality(input_df, network)
    assert filtered_df.columns == input_df.columns
    assert {row.doc_id for row in filtered_df.collect()} & {1, 2, -1, -2} == {2}


def test_training_sample_respects_limits_without_truncating_texts(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit", lambda chunks, counts, *_: (chunks, counts))
    texts = [make_text(n, 2_000)[:10_000] for n in range(6)]
    input_df = documents(spark, list(enumerate(texts)))
    labels_df = table(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(6)])
    full_examples = {chunk_texts(pa.array([text]))[0].tobytes() for text in texts}
    for limits, expected_count in (
        ({}, 6),
        ({"max_bytes": 35_000}, 3),
        ({"max_examples": 2}, 2),
    ):
        chunks, counts = train_quality_model(input_df, labels_df, **limits)
        sampled_examples = {
            text_chunks.tobytes()
            for text_chunks in np.split(chunks, counts.cumsum()[:-1])
        }
        assert (
            len(sampled_examples) == expected_count
            and sampled_examples <= full_examples
        )


def test_non_empty_texts_score_one_half_without_labels(spark):
    network = train_quality_model(documents(spark, []), table(spark, LABEL_SCHEMA, []))
    scores_df = documents(spark, EDGE_CASE_DOCUMENTS[:4]).select(
        quality_score(network, F.col("text"))
    )
    assert collect_sorted_rows(scores_df) == [(0,), (0,), (0.5,), (0.5,)]

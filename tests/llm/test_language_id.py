"""Tests that language filters are accurate on held-out texts and approximate exact n-gram counts."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from commitloom.llm.language_id import NGRAM_BYTES, train_language_filters
from commitloom.llm.queries import read_corpus_table, document_languages
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, table

# Eleven synthetic languages, each with an alphabet of five consecutive letters.
ALPHABETS = {f"lang {n}": "abcdefghijklmnopqrstuvwxyz"[2 * n :][:5] for n in range(11)}


def make_language_text(lang: str, n_words: int, seed: int = 0) -> str:
    rng = Random(seed)
    return " ".join("".join(rng.choices(ALPHABETS[lang], k=4)) for _ in range(n_words))


def get_ngrams(text: str) -> list[str]:
    return [
        f" {text} "[i : i + n] for n in NGRAM_BYTES for i in range(len(text) + 3 - n)
    ]


@pytest.fixture(scope="module")
def crowded_filters(spark):
    rows = [(lang, make_language_text(lang, 400)) for lang in ALPHABETS]
    rows += [rows[7], (None, "no language"), ("no text", None), ("no letter", "123")]
    return train_language_filters(
        table(spark, "lang STRING, text STRING", rows), 12, min_ratio=0
    )


def test_identifies_language_of_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.01")
    held_out_df = document_languages(spark, data_dir).filter("held_out")
    labeled_df = held_out_df.join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    n_documents, accuracy = labeled_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert n_documents > 300 and accuracy >= 0.97


def test_hit_counts_are_corrected_for_false_positives(crowded_filters):
    assert crowded_filters.false_positive_rates.min() > 0.1
    texts = [make_language_text(lang, 300, seed=1) for lang in ("lang 0", "lang 10")]
    for text, hits in zip(texts, crowded_filters.corrected_hits(pa.array(texts))):
        training_ngram_sets = (
            set(get_ngrams(make_language_text(lang, 400)))
            for lang in crowded_filters.languages
        )
        exact_hits = [
            sum(ngram in ngrams for ngram in get_ngrams(text))
            for ngrams in training_ngram_sets
        ]
        assert hits == pytest.approx(exact_hits, abs=0.07 * len(get_ngrams(text)))


def test_identify_uses_full_text_and_handles_edge_cases(spark, crowded_filters):
    mixed_text = f"{make_language_text('lang 1', 100_000)} {make_language_text('lang 9', 150_000).upper()}"
    rows = [*EDGE_CASE_DOCUMENTS, (1, mixed_text), (2, "12 € ..."), (3, "語")]
    prediction = crowded_filters.identify(F.col("text"))
    results = collect_sorted_rows(
        documents(spark, rows).select("doc_id", prediction["lang"], prediction["score"])
    )
    assert len(results) == len(rows) and all(0 <= score <= 1 for *_, score in results)
    assert {doc_id for doc_id, lang, _ in results if lang == "und"} == {-1, -2, -3, 2}
    assert (1, "lang 9") in [result[:2] for result in results]
    assert (
        crowded_filters.languages[0] == "lang 7"
        and len(crowded_filters.languages) == 11
    )


def test_recognizes_word_seen_once_in_large_corpus(spark):
    rows = [
        ("lang 0", make_language_text("lang 0", 200_000)),
        ("lang 5", f"{make_language_text('lang 5', 150_000)} xyzzy"),
    ]
    filters = train_language_filters(table(spark, "lang STRING, text STRING", rows))
    assert spark.range(1).select(filters.identify(F.lit("xyzzy"))).first()[0] == (
        "lang 5",
        1,
    )


def test_filter_size_scales_with_distinct_ngrams(spark):
    text = "".join(Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=400_000))
    filters = train_language_filters(
        table(spark, "lang STRING, text STRING", [("noise", text)])
    )
    assert filters.false_positive_rates[0] < 0.01
    assert filters.corrected_hits(pa.array([text]))[0, 0] == pytest.approx(
        len(get_ngrams(text))
    )


def test_language_is_undetermined_without_training_data(spark):
    filters = train_language_filters(table(spark, "lang STRING, text STRING", []))
    assert spark.range(1).select(filters.identify(F.lit("words"))).first()[0] == (
        "und",
        0,
    )

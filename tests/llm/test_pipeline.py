"""Tests that each corpus pipeline stage removes only the documents it targets."""

import zlib

import corpus_pipeline
from commitloom.llm.packing import build_sequences
from commitloom.llm.queries import read_corpus_table
from commitloom.sources.scratch import materialize
from commitloom.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, replace_words

SPOILT, COPY, NEAR_COPY, LEAK = range(10**6, 10**6 + 4)


def write_input_with_documents(spark, sample_dir, data_dir, rows) -> str:
    for name in ("labels", "benchmark"):
        (data_dir / f"{name}.parquet").symlink_to(sample_dir / f"{name}.parquet")
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def test_injected_documents_are_dropped_at_expected_stage(spark, samples, tmp_path):
    sample_dir = samples / "sf0.01"
    documents_df, labels_df, benchmark_df = (
        read_corpus_table(spark, str(sample_dir), name)
        for name in ("documents", "labels", "benchmark")
    )
    high_quality_df = documents_df.join(
        labels_df.filter("quality = 1"), "doc_id"
    ).filter("n_chars BETWEEN 2000 AND 3000")
    clean_text = " ".join(
        reversed(high_quality_df.orderBy("doc_id").first().text.split(" "))
    )
    benchmark_text = " ".join(row.text for row in benchmark_df.head(3))
    # The first document is deliberately corrupted for this test.
    injected_rows = [
        (SPOILT, clean_text.upper().replace(" ", "!! ")),
        (COPY, clean_text),
        (NEAR_COPY, replace_words(clean_text, 50)),
        (LEAK, f"{clean_text[:500]} {benchmark_text}"),
    ]
    rows = [
        *collect_sorted_rows(documents_df.select("doc_id", "text")),
        *EDGE_CASE_DOCUMENTS,
        (5_000, clean_text),
        *injected_rows,
    ]
    output_dir = f"{tmp_path}/out"
    packed_df = corpus_pipeline.run(
        spark, write_input_with_documents(spark, sample_dir, tmp_path, rows), output_dir
    )

    before = set(collect_sorted_rows(documents(spark, rows)))
    for (stage_name, _), (dropped_id, _) in zip(corpus_pipeline.STAGES, injected_rows):
        after = set(
            collect_sorted_rows(read_table(spark, f"{output_dir}/{stage_name}"))
        )
        assert after < before and len(after) > 0.8 * len(before)
        assert {row[0] for row in before - after} & {5_000, *dict(injected_rows)} == {
            dropped_id
        }
        before = after
    assert packed_df.filter("piece = 0").count() == len(before)


def test_final_stage_outputs_sequence_token_ids(spark):
    packed_df = materialize(
        corpus_pipeline.pack_sequences(spark, documents(spark, EDGE_CASE_DOCUMENTS), "")
    )
    ids_by_sequence = dict(
        build_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert packed_df.count() == len(EDGE_CASE_DOCUMENTS)
    for chunk in packed_df.collect():
        ids = ids_by_sequence[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length]
        assert ids == chunk.ids and zlib.crc32(ids) == chunk.ids_crc32


def test_empty_input_produces_empty_output(spark, samples, tmp_path):
    data_dir = write_input_with_documents(spark, samples / "sf0.001", tmp_path, [])
    assert corpus_pipeline.run(spark, data_dir).isEmpty()

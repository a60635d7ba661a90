"""Tests that the digest index persists across sessions, adds batches idempotently and is never shuffled."""

from commitloom.llm.exact_dedup import DigestIndex
from commitloom.llm.frames import select_documents_by_key, row_key
from commitloom.sources.scratch import materialize
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents


def test_new_batch_is_deduplicated_against_index_idempotently(spark, tmp_path):
    initial_index = DigestIndex(spark, str(tmp_path), n_buckets=3)
    initial_index.add(documents(spark, [(5, "old"), (6, "other")]), "monday")
    for catalog_table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")

    index = DigestIndex(spark.newSession(), str(tmp_path))
    batch_df = documents(
        spark, [(1, "o l d"), (6, "other"), (8, "new"), (7, "new"), (7, "new")]
    )
    for _ in range(2):
        result_df = index.add(batch_df, "tuesday").select(
            "doc_id", "keep_id", "group_size", "kept"
        )
        assert collect_sorted_rows(result_df) == [
            (1, 5, 1, False),
            (6, 6, 1, False),
            (7, 7, 3, False),
            (7, 7, 3, True),
            (8, 7, 3, False),
        ]
    assert collect_sorted_rows(index.entries().drop("digest")) == [
        (5, "monday"),
        (6, "monday"),
        (7, "tuesday"),
    ]


def test_anti_join_shuffles_only_the_batch(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), n_buckets=3)
    index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_rows_and_keys_are_each_shuffled_once(spark, capsys):
    input_df = documents(spark, EDGE_CASE_DOCUMENTS)
    select_documents_by_key(
        input_df, materialize(input_df.select(row_key())).hint("merge")
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_deduplicate_preserves_all_columns(spark, tmp_path):
    input_df = documents(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = DigestIndex(spark, str(tmp_path)).deduplicate(input_df, "all")
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df) == sort_rows(
        row for row in set(collect_sorted_rows(input_df)) if row[1]
    )

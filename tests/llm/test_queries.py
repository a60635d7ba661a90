"""Tests that corpus jobs with a SQL definition return the same results as that SQL."""

import pytest

from commitloom import llm
from commitloom.definitions import load_sql_definitions
from commitloom.llm import queries
from commitloom.llm.__main__ import main
from commitloom.sources.tables import read_table
from tests.comparing import assert_same_table, run_duckdb_query
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_text, table

SQL_DEFINITIONS = load_sql_definitions(llm)
SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def make_edge_case_tables() -> dict[str, list[tuple]]:
    item_text = make_text("item", 20)
    large_html = "é" * 500
    texts = [
        "a b",
        "a\tb",
        " a b ",
        "ab",
        "AB",
        f"{make_text(1, 380)} {item_text.upper().replace(' ', ', ')}",
        f"{make_text(2, 381)} {item_text}",
        " ".join(item_text.split()[3:15]),
        " ".join(item_text.split()[3:16]),
        "Short",
        "item short_item ÄÖ short item short",
        make_text(3, 5_000),
    ]
    benchmark_items = [
        (10, item_text),
        (9, item_text),
        (9, "short item"),
        (None, "same ROW"),
        (1, None),
        (2, "?!"),
    ]
    pages = [
        (1, "u", large_html),
        (3, None, large_html),
        (None, "a b\r\nc", large_html),
        (3, "u", large_html),
    ]
    pages += [
        (4, "ü", large_html[1:] + "e"),
        (5, "u", large_html[1:] + "e"),
        (6, "", None),
        (7, "u", ""),
    ]
    pages += [(-8, "u", "\r\n\r\nWARC/1.1\r\n\r\n"), (9, "u", make_text(4, 300_000))]
    return {
        "documents": [*EDGE_CASE_DOCUMENTS, *enumerate(texts)],
        "benchmark": benchmark_items,
        "pages": pages,
    }


@pytest.fixture(scope="module")
def folders(spark, samples, tmp_path_factory):
    data_dirs = {"sample": samples / "sf0.001"}
    for dataset, tables in {
        "odd": make_edge_case_tables(),
        "empty": dict.fromkeys(SCHEMAS, []),
    }.items():
        data_dirs[dataset] = tmp_path_factory.mktemp(dataset)
        for table_name, rows in tables.items():
            table(spark, SCHEMAS[table_name], rows).write.parquet(
                f"{data_dirs[dataset]}/{table_name}.parquet"
            )
    return data_dirs


@pytest.mark.parametrize("job", SQL_DEFINITIONS)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_sql_definition(spark, folders, job, tables):
    result_df = getattr(queries, job)(spark, str(folders[tables]))
    assert_same_table(
        result_df.toArrow(), run_duckdb_query(folders[tables], SQL_DEFINITIONS[job])
    )


def test_job_runs_from_command_line(spark, folders, tmp_path):
    for batch in ("monday", "tuesday"):
        options = f"--data {folders['odd']} --index {tmp_path}/index --save {tmp_path}/{batch}"
        main(f"exact_duplicates {options} --batch {batch}".split())
    assert not read_table(spark, tmp_path / "monday").filter("kept").isEmpty()
    assert read_table(spark, tmp_path / "tuesday").filter("kept").isEmpty()

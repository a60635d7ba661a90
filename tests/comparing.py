"""Helpers for running SQL definitions in DuckDB and comparing tables regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(data_dir: str | Path, sql: str) -> pa.Table:
    """Register each Parquet table in the directory as a view and run the query."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the table's rows as tuples in a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows that may contain nulls, comparing non-float columns before float columns."""

    def sort_key(row: tuple) -> tuple[str, str]:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), repr(row)

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order. Floats use a relative tolerance, and NaN equals NaN."""
    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right

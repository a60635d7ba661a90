"""Load input tables. The output of one job can be the input of the next.

A table is a file or directory, read as Parquet unless its extension indicates another format.
"""

from collections.abc import Mapping
from functools import cache
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from commitloom.functions.time import HOUR_MS, UTC_PARTITION_COLUMNS, in_utc_partition
from commitloom.sources import files
from commitloom.sources.balance_store import BalanceStore
from commitloom.sources.schemas import SCHEMAS
from commitloom.sources.tables import resolve_current_revision

OTHER_FORMATS = {".json": "json", ".jsonl": "json", ".orc": "orc"}
FILE_METADATA_TYPE = (
    "STRUCT<file_path: STRING, file_size: BIGINT, file_modification_time: TIMESTAMP>"
)
_FILE_METADATA_EXPR = "struct(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"

TableLocations = str | Mapping[str, str]
"""A directory containing ``<table>.parquet`` for each input, or a mapping of table name to path."""


def resolve_table_path(data: TableLocations, table: str) -> str:
    """Return the path of an input table."""
    if not isinstance(data, Mapping):
        return f"{data}/{table}.parquet"
    if table not in data:
        raise ValueError(f"No location was given for the table {table}.")
    return str(data[table])


def load(spark: SparkSession, data: TableLocations, table: str) -> DataFrame:
    """Read an input table with its declared schema. ``balances`` may also be a ``BalanceStore``."""
    path = resolve_table_path(data, table)
    if table == "balances" and BalanceStore.exists_at(spark, path):
        return BalanceStore(spark, path).as_balances()
    return _drop_partition_columns(
        spark.read.load(
            resolve_current_revision(spark, path), **_reader_options(path, table)
        ),
        table,
    )


def load_balances(
    spark: SparkSession, data: TableLocations, keys: DataFrame
) -> DataFrame:
    """Read balances for the given account keys, pruning partitions for a ``BalanceStore``."""
    path = resolve_table_path(data, "balances")
    if BalanceStore.exists_at(spark, path):
        return BalanceStore(spark, path).as_balances(keys)
    return load(spark, data, "balances").join(
        keys.distinct(), "account_key", "left_semi"
    )


def load_hour(spark: SparkSession, data: TableLocations, hour_ms: int) -> DataFrame:
    """Read one hour of the request log, pruning to one date/hour partition if it is partitioned."""
    path = resolve_table_path(data, "requests")
    requests = spark.read.load(
        resolve_current_revision(spark, path), **_reader_options(path, "requests")
    )
    if set(UTC_PARTITION_COLUMNS) <= set(requests.columns):
        requests = requests.filter(in_utc_partition(f"{hour_ms}L"))
    hour_filter = f"ts >= timestamp_millis({hour_ms}) AND ts < timestamp_millis({hour_ms + HOUR_MS})"
    return _drop_partition_columns(requests.filter(hour_filter), "requests")


def list_files(spark: SparkSession, data: TableLocations, table: str) -> DataFrame:
    """List a table's files as ``file`` structs (path, size, mtime) without opening them."""
    path = resolve_current_revision(spark, resolve_table_path(data, table))
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).selectExpr(
        _FILE_METADATA_EXPR
    )


def load_files(
    spark: SparkSession, data: TableLocations, table: str, paths: list[str]
) -> DataFrame:
    """Read the given paths from ``list_files`` and add a ``file`` metadata column."""
    df = spark.read.load(
        list(map(unquote, paths)),
        **_reader_options(resolve_table_path(data, table), table),
    )
    return df.selectExpr("*", _FILE_METADATA_EXPR)


def load_stream(
    spark: SparkSession,
    data: TableLocations,
    table: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, oldest file first."""
    table_path = resolve_table_path(data, table)
    path = resolve_current_revision(spark, table_path)
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    rate_limit_options = (
        {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    )
    # Disable partition discovery so the schema is independent of the directories present at start.
    reader = spark.readStream.option("recursiveFileLookup", True)
    return reader.load(path, **_reader_options(table_path, table), **rate_limit_options)


def _drop_partition_columns(df: DataFrame, table: str) -> DataFrame:
    """Drop the columns added by Spark's partition discovery."""
    return df.select(*_column_names(table))


@cache
def _column_names(table: str) -> list[str]:
    return StructType.fromDDL(SCHEMAS[table]).names


def _reader_options(path: str, table: str) -> dict[str, str]:
    """Return reader options that fail on a schema mismatch instead of producing null rows."""
    file_format = OTHER_FORMATS.get(PurePosixPath(path).suffix, "parquet")
    return {"format": file_format, "schema": SCHEMAS[table], "mode": "FAILFAST"}

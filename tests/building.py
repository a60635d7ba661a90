"""Helpers for building small input tables. Times are given in milliseconds and stored as microseconds."""

import os
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from commitloom.sources.schemas import SCHEMAS


def request(seq: int, ts_ms: float, transaction_id: str | None, **fields) -> dict:
    return {
        "seq": seq,
        "ts": int(ts_ms * 1000),
        "request_uid": f"token-{seq}",
        "response_host": "caller.invalid",
        "response_port": 1,
        "transaction_id": transaction_id,
        **fields,
    }


def read(seq: int, ts_ms: float, transaction_id: str | None, *keys: str | None) -> dict:
    return request(
        seq, ts_ms, transaction_id, request_type="READ", read_keys=list(keys)
    )


def commit(
    seq: int, ts_ms: float, transaction_id: str | None, **amounts: float
) -> dict:
    return request(
        seq, ts_ms, transaction_id, request_type="COMMIT", writes=list(amounts.items())
    )


def balance(key: str, amount: float | None, write_time_ms: int) -> dict:
    return {"account_key": key, "amount": amount, "write_time_us": write_time_ms * 1000}


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as one Parquet file and return the directory for use as job input."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def deliver(data_dir: Path, table_name: str, rows: list[dict] | pa.Table) -> None:
    """Append a file to a streaming source table, with a later mtime than the previous files."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / "_arriving"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else arrow_table(table_name, rows),
        staging_path,
    )
    os.utime(staging_path, (1_700_000_000 + file_index,) * 2)
    staging_path.rename(table_dir / f"part-{file_index:03d}.parquet")


def encode_varint(value):
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def length_prefixed(payload):
    return encode_varint(len(payload)) + payload


def field(field_number, value):
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + length_prefixed(value)
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 1) + struct.pack("<d", value)
    return encode_varint(field_number << 3) + encode_varint(value)

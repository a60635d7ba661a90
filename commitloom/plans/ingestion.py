"""Ingest raw captures into a typed request log and quarantine malformed records."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.requests import TS_MS
from commitloom.functions.time import UTC_PARTITION_COLUMNS, utc_partition_exprs
from commitloom.operators.joins import union_by_name
from commitloom.operators.slices import slice_count
from commitloom.runtime import run_concurrently
from commitloom.sources.inputs import TableLocations, load
from commitloom.sources.request_frames import parse_frames
from commitloom.sources.request_lines import parse_lines
from commitloom.sources.scratch import materialize, output_folder
from commitloom.sources.tables import publish

MIN_PARSE_SLICE_ROWS = 2_000


def ingest_request_lines(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Parse JSON request lines into ``requests`` and write malformed lines to ``quarantine``.

    Returns one row per entry of every line, read back from the two tables.
    """
    return _ingest(
        load(spark, data, "request_lines"), parse_lines, output_folder(spark, output)
    )


def ingest_request_frames(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Parse wire-format requests into ``requests`` and write malformed frames to ``quarantine``.

    Returns one row per entry of every frame, read back from the two tables.
    """
    frames = load(spark, data, "request_frames")
    output = output_folder(spark, output)
    return _ingest(frames, lambda raw_df: materialize(parse_frames(raw_df)), output)


def _ingest(
    raw_df: DataFrame, parse: Callable[[DataFrame], DataFrame], output: str
) -> DataFrame:
    position_col = raw_df.columns[0]
    # Range partitioning by time balances the expensive parsing and limits the directories each task
    # writes to. Fix the partition count, as Spark would coalesce by size, a poor proxy for that cost.
    n_partitions = slice_count(
        raw_df.sparkSession, raw_df.count(), min_rows=MIN_PARSE_SLICE_ROWS
    )
    partitioned_df = raw_df.repartitionByRange(
        n_partitions, "received_at", position_col
    )
    parsed_df = parse(
        partitioned_df.selectExpr("*", *utc_partition_exprs("unix_millis(received_at)"))
    )
    valid_df = parsed_df.filter("reason IS NULL").selectExpr(
        f"{position_col} AS seq",
        "received_at AS ts",
        f"* EXCEPT (reason, {', '.join(raw_df.columns)})",
    )
    invalid_df = parsed_df.filter("reason IS NOT NULL").select(
        *raw_df.columns, "reason"
    )
    requests, quarantine = run_concurrently(
        raw_df.sparkSession,
        lambda: publish(valid_df, f"{output}/requests", UTC_PARTITION_COLUMNS),
        lambda: publish(invalid_df, f"{output}/quarantine"),
    )
    return union_by_name(
        _explode_entries(requests).withColumnRenamed("seq", position_col),
        quarantine.selectExpr(
            position_col,
            "0 AS pos",
            "unix_millis(received_at) AS ts_ms",
            "false AS is_valid",
        ),
    )


def _explode_entries(requests: DataFrame) -> DataFrame:
    reads_expr = "transform(read_keys, key -> struct(key AS account_key, double(NULL) AS amount))"
    entries_expr = f"concat(coalesce({reads_expr}, array()), coalesce(writes, array()))"
    return requests.selectExpr(
        "*", f"posexplode_outer({entries_expr}) AS (index, entry)"
    ).selectExpr(
        "seq",
        "coalesce(index + 1, 0) AS pos",
        f"{TS_MS} AS ts_ms",
        "true AS is_valid",
        "uid",
        "request_uid",
        "response_host",
        "response_port",
        "transaction_id",
        "request_type",
        "read_keys IS NOT NULL AS has_read_payload",
        "entry.account_key",
        "entry.amount",
    )

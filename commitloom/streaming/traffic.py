"""Monitor and archive the raw request stream, independent of transaction semantics."""

import math
import secrets
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.requests import NORMALIZED_TYPE, TS_MS
from commitloom.functions.sql import exprs
from commitloom.functions.time import (
    HOUR_MS,
    UTC_PARTITION_COLUMNS,
    floor_to,
    utc_partition_exprs,
)
from commitloom.operators.joins import union_by_name
from commitloom.sources import files
from commitloom.sources.inputs import TableLocations
from commitloom.sources.schemas import SCHEMAS
from commitloom.sources.tables import empty_table
from commitloom.streaming.runner import StreamOptions, StreamRun

TOTALS_SCHEMA = "n_requests BIGINT, n_reads BIGINT, n_commits BIGINT, n_other BIGINT"
HOT_KEY_SCHEMA = "account_key STRING, approx_requests BIGINT, total_requests BIGINT"


def stream_count_requests(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Maintain running row counts in ``totals`` to verify that a run consumes the whole source."""
    run = StreamRun(spark, data, output, options)
    totals = run.output_snapshot("totals", TOTALS_SCHEMA)
    counts = run.source("requests").selectExpr(
        "count(*) AS n_requests",
        "count_if(request_type = 'READ') AS n_reads",
        "count_if(request_type = 'COMMIT') AS n_commits",
        f"count_if({NORMALIZED_TYPE} = 'UNKNOWN') AS n_other",
    )
    run.drain(counts, totals.write, mode="complete")
    return totals.latest().selectExpr(
        *(f"coalesce(max({col}), 0) AS {col}" for col in totals.columns)
    )


def stream_hot_keys(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    options: StreamOptions | None = None,
    hot_share: float = 0.005,
) -> DataFrame:
    """Maintain ``hot_keys``, the keys found in at least ``hot_share`` of all delivered requests.

    Uses lossy counting (Manku and Motwani, 2002). Infrequent keys are pruned after each batch, and
    a key that reappears records its maximum undercount in ``missed``. The undercount is at most a
    tenth of the hot-key threshold, and the state does not grow with key cardinality.
    """
    run = StreamRun(spark, data, output, options)
    counters = run.state_table(
        "counters", "account_key STRING, n BIGINT, missed BIGINT"
    )
    hot_keys = run.output_snapshot("hot_keys", HOT_KEY_SCHEMA)
    support = Fraction(str(hot_share))

    def update_hot_keys(step: int, batch: DataFrame) -> None:
        # A null key is added to every request, so its counter is the total request count.
        previous_counts = counters.latest(step)
        n_previous = sum(
            row.n for row in previous_counts.filter("account_key IS NULL").collect()
        )
        n_total = n_previous + batch.count()
        key_occurrences = batch.selectExpr(
            "explode(array_union(keys, array(NULL))) AS account_key", "1 AS n"
        )
        merged = (
            union_by_name(key_occurrences, previous_counts)
            .groupBy("account_key")
            .agg(
                *exprs(
                    "sum(n) AS n",
                    f"coalesce(max(missed), {n_previous * support // 10}) AS missed",
                )
            )
        )
        retained = counters.write(
            step, merged.filter(f"n + missed > {n_total * support // 10}")
        )
        hot_counts = retained.filter(
            f"account_key IS NOT NULL AND n + missed >= {math.ceil(n_total * support)}"
        )
        hot_keys.write(
            step,
            hot_counts.selectExpr(
                "*", "n AS approx_requests", f"{n_total} AS total_requests"
            ),
        )

    keys_expr = "concat(coalesce(read_keys, array()), coalesce(writes.account_key, array())) AS keys"
    run.drain(run.source("requests").selectExpr(keys_expr), update_hot_keys)
    return hot_keys.latest()


def stream_land_requests(
    spark: SparkSession,
    data: TableLocations,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Write each request exactly once to ``archive``, by UTC date and hour, and return a summary.

    Duplicates share the original's timestamp, so each batch is anti-joined only with the hourly
    partitions it touches. Deduplicating against the archive needs no separate state, detects
    duplicates however late they arrive, and makes a replayed batch append only the missing rows.
    """
    run = StreamRun(spark, data, output, options)
    archive_path = f"{run.output}/archive"

    def read_archive(partition_glob: str) -> DataFrame:
        paths = files.glob(spark, f"{archive_path}/{partition_glob}")
        reader = spark.read.schema(SCHEMAS["requests"])
        return (
            reader.parquet(*paths) if paths else empty_table(spark, SCHEMAS["requests"])
        )

    def archive_batch(_: int, batch: DataFrame) -> None:
        partitions = batch.select(*UTC_PARTITION_COLUMNS).distinct().collect()
        if not partitions:
            return
        partition_paths = ",".join(
            f"date={row.date}/hour={row.hour}" for row in partitions
        )
        new_rows = batch.dropDuplicates(["seq"]).join(
            read_archive(f"{{{partition_paths}}}"), "seq", "left_anti"
        )
        writer = new_rows.hint("rebalance", *UTC_PARTITION_COLUMNS).write.partitionBy(
            *UTC_PARTITION_COLUMNS
        )
        # With the default attempt ID, files left by a killed job would also be committed.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.mode("append").parquet(archive_path)

    run.drain(
        run.source("requests").selectExpr("*", *utc_partition_exprs(TS_MS)),
        archive_batch,
    )
    return (
        read_archive("date=*/hour=*")
        .groupBy(
            *exprs(
                f"{floor_to(TS_MS, HOUR_MS)} AS hour_ms",
                f"{NORMALIZED_TYPE} AS request_type",
            )
        )
        .agg(
            *exprs(
                "count(*) AS n_requests",
                "min(seq) AS min_seq",
                "max(seq) AS max_seq",
                "coalesce(sum(array_size(read_keys)), 0) AS n_read_keys",
                "coalesce(sum(array_size(writes)), 0) AS n_writes",
            )
        )
    )

"""Range-partition an ordered table into slices of roughly equal size.

Boundaries are sampled from the data, so slices stay balanced despite time or key skew.
They only affect how work is distributed, never the results.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitloom.runtime import make_portable

MIN_ROWS_SETTING = "spark.commitloom.slice.minRows"
MAX_ROWS_SETTING = "spark.commitloom.slice.maxRows"

# These bound all slice metadata that is collected or broadcast, regardless of table size.
MAX_SLICES = 100_000
SAMPLES_PER_SLICE = 20
MIN_SAMPLE_SIZE = 2_000

MAX_INLINE_BOUNDARIES = 15

Position = tuple[int, ...]


def min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum row count that justifies running a slice as a separate task."""
    return int(spark.conf.get(MIN_ROWS_SETTING, "25000"))


def max_slice_rows(spark: SparkSession) -> int:
    """Return the maximum row count that a task is expected to hold in memory."""
    return int(spark.conf.get(MAX_ROWS_SETTING, "1000000"))


def slice_count(
    spark: SparkSession,
    n_rows: int,
    slices_per_core: int = 1,
    min_rows: int | None = None,
) -> int:
    """Choose a slice count that uses all cores and fits task memory without creating tiny slices."""
    n_cores = spark.sparkContext.defaultParallelism
    target_slices = max(
        slices_per_core * n_cores, math.ceil(n_rows / max_slice_rows(spark))
    )
    return max(
        1, min(target_slices, n_rows // (min_rows or min_slice_rows(spark)), MAX_SLICES)
    )


def compute_slice_boundaries(
    df: DataFrame,
    sort_exprs: Sequence[str],
    slices_per_core: int = 1,
    min_rows: int | None = None,
    min_slices: int = 2,
) -> list[Position]:
    """Return ascending boundaries for balanced slices, or ``[]`` for fewer than ``min_slices``.

    ``sort_exprs`` are non-null integer expressions, compared lexicographically. A sort key that
    fills an entire slice is returned more than once. ``df`` is scanned twice and should be cheap
    to read.
    """
    n_rows = df.count()
    n_slices = slice_count(df.sparkSession, n_rows, slices_per_core, min_rows)
    if n_slices < min_slices:
        return []
    fraction = min(1.0, max(MIN_SAMPLE_SIZE, SAMPLES_PER_SLICE * n_slices) / n_rows)
    sample = sorted(
        map(tuple, df.selectExpr(*sort_exprs).sample(fraction, seed=0).collect())
    )
    return [sample[index * len(sample) // n_slices] for index in range(1, n_slices)]


def slice_index_sql(
    sort_exprs: Sequence[str], boundaries: Sequence[Position], offset: int = 0
) -> str:
    """Build SQL that binary-searches the boundaries for a row's slice index, starting at ``offset``.

    Short boundary lists are inlined as branches that Spark compiles; longer ones use an array.
    """
    if not boundaries:
        return str(offset)
    if len(boundaries) > MAX_INLINE_BOUNDARIES:
        boundaries_sql = (
            f"from_json('{json.dumps(boundaries)}', 'ARRAY<ARRAY<BIGINT>>')"
        )
        sort_key_sql = f"array({', '.join(f'bigint({expr})' for expr in sort_exprs)})"
        strides = ", ".join(
            str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
        )
        return f"""{offset} + aggregate(array({strides}), 0, (passed, stride) ->
            if(get({boundaries_sql}, passed + stride - 1) <= {sort_key_sql}, passed + stride, passed))"""
    middle = len(boundaries) // 2
    is_before = "false"
    for expr, bound in reversed(list(zip(sort_exprs, boundaries[middle]))):
        is_before = f"({expr} < {bound}L OR {expr} = {bound}L AND {is_before})"
    left_sql = slice_index_sql(sort_exprs, boundaries[:middle], offset)
    right_sql = slice_index_sql(
        sort_exprs, boundaries[middle + 1 :], offset + middle + 1
    )
    return f"if({is_before}, {left_sql}, {right_sql})"


def collect_slice_ids(df: DataFrame) -> list[int]:
    """Collect the distinct values of the ``slice`` column in ascending order."""
    return sorted(row.slice for row in df.select("slice").distinct().collect())


def in_slices(slice_ids: Sequence[int], n_slices: int) -> Column:
    """Return a predicate matching rows whose ``slice`` is in ``slice_ids``."""
    ids_sql = ", ".join(map(str, slice_ids))
    return F.expr(f"slice IN ({ids_sql})" if len(slice_ids) < n_slices else "true")


def apply_per_slice(
    df: DataFrame, n_slices: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each ``slice`` as an Arrow table, using one task per slice."""
    partitioned = df.repartitionById(n_slices, "slice")
    return partitioned.groupBy("slice").applyInArrow(make_portable(func), schema)


def map_sorted_slices(
    df: DataFrame,
    n_slices: int,
    sort_cols: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like ``apply_per_slice``, but Spark sorts each slice and streams it to ``func`` in batches."""
    partitioned = df.repartitionById(n_slices, "slice").sortWithinPartitions(*sort_cols)
    return partitioned.mapInArrow(make_portable(func), schema)

"""Convert between one row per request and one row per payload entry.

An entry is identified by ``pos``, its 1-based position in the caller's list. Entries with a null
key are dropped, and the rest keep their original positions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from commitloom.functions.sql import exprs
from commitloom.operators.joins import lookup


def explode_entries(df: DataFrame, payload_col: str) -> DataFrame:
    """Explode an array of keys or keyed structs into one row per entry with a non-null key."""
    is_struct_array = isinstance(
        df.schema[payload_col].dataType.elementType, StructType
    )
    return (
        df.selectExpr(
            f"* EXCEPT ({payload_col})", f"posexplode({payload_col}) AS (index, entry)"
        )
        .selectExpr(
            "* EXCEPT (index, entry)",
            "index + 1 AS pos",
            "entry.*" if is_struct_array else "entry AS account_key",
        )
        .filter("account_key IS NOT NULL")
    )


def attach_entries(
    requests: DataFrame, entries: DataFrame, copies: bool = False
) -> DataFrame:
    """Add an ordered ``entries`` array to each request, bounded by that request's payload size.

    Set ``copies`` if ``requests`` may contain duplicate ``seq`` values that could skew the join.
    """
    arrays = entries.groupBy("seq").agg(
        *exprs("sort_array(collect_list(struct(pos, * EXCEPT (seq, pos)))) AS found")
    )
    joined = (
        lookup(requests, arrays, ["seq"])
        if copies
        else requests.join(arrays, "seq", "left")
    )
    return joined.selectExpr(*requests.columns, "coalesce(found, array()) AS entries")


def flatten_entries(requests: DataFrame) -> DataFrame:
    """Return one row per element of ``entries``, or one row with ``pos`` 0 if a request has none."""
    flattened = requests.selectExpr("* EXCEPT (entries)", "inline_outer(entries)")
    return flattened.selectExpr("seq", "coalesce(pos, 0) AS pos", "* EXCEPT (seq, pos)")

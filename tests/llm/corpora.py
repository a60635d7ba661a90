"""Helpers for building small corpora. All texts in these tests are synthetic."""

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_key",
    "label",
    "digest",
    "overlap",
    "score",
    "kept",
    "item",
    "start",
    "a.b",
)

# Covers null, empty, blank and unusual texts, null and duplicate IDs, and a duplicate row.
EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\v\f\r"),
    (-4, "ÄÖ ß \U0001f600 \x00 İ x"),
    (None, "a text without an id"),
    (None, "another text without an id"),
    (-5, "one text under a shared id"),
    (-5, "and quite another one"),
    (-6, "the very same row"),
    (-6, "the very same row"),
]


def make_text(seed: Hashable, n_words: int) -> str:
    """Generate a deterministic sequence of random words specific to the seed."""
    rng = Random(repr(seed))
    return " ".join(
        f"w{rng.randrange(10 ** rng.randint(1, 11))}" for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return the text with "x" appended to the words at the given positions."""
    words = text.split(" ")
    for position in positions:
        words[position] += "x"
    return " ".join(words)


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return spark.createDataFrame(arrow_table).withColumns(extra_columns).coalesce(3)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return table(spark, "doc_id BIGINT, text STRING", rows)


def words_of(text: str | None) -> list[bytes]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"\S+", (text or "").encode().lower())


def get_shingles(text: str | None) -> list[tuple]:
    words = words_of(text)
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))]


def brute_force_components(items: Sequence, is_similar: Callable) -> list[list[int]]:
    """Return the item indices of each connected component, using all-pairs comparison."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and is_similar(items[i], items[j]):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    components = defaultdict(list)
    for index, label in enumerate(labels):
        components[label].append(index)
    return list(components.values())

"""Remove duplicate passages from documents, keeping the first occurrence.

Paragraphs (the lines of a text) are grouped by MinHash banding, verified by their exact Jaccard
index and clustered into connected components, so lightly edited copies are removed too. Adjacent
lines that are too short are merged and split with content-defined chunking, so copies get the same
boundaries regardless of line wrapping.

Paragraph similarity misses a passage pasted into otherwise different paragraphs. The ``verbatim``
module handles that case with a MinHash of every sliding window of words, also verified exactly.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitloom.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hash,
    to_struct_array,
)
from commitloom.llm.frames import TEXT, row_key, stored
from commitloom.llm.minhash import SKETCH_TYPE, Bands, minhash
from commitloom.llm.shingles import SimilarityConfig
from commitloom.llm.similar_classes import BLOCK_ITEMS, similar_classes
from commitloom.llm.texts import Words, text_udf, remove_spans
from commitloom.llm.verbatim import SEGMENTS_TYPE, repeated_windows, segment_texts
from commitloom.sources.scratch import materialize

JACCARD = SimilarityConfig()


@stored
def repeated_spans(
    documents: DataFrame,
    min_words: int = 50,
    similarity: SimilarityConfig = JACCARD,
    recall: float = 0.999,
    max_hashes: int = 64,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return the ``row_key`` and duplicate byte ``spans`` of each document repeating earlier text.

    Documents are ordered by ``doc_id``, nulls last, and duplicate rows count as one document. A
    paragraph or chunk of short lines with at least ``min_words`` words is a duplicate unless it is
    the first in its component; a pair at the threshold is detected with probability ``recall``. Any
    window of ``min_words`` consecutive words that also occurs in a document with a lower id is a
    duplicate too, ignoring case (A-Z) and whitespace. Nothing else is flagged, so null, empty and
    short texts have no spans. Spans may overlap.
    """
    bands = Bands.tuned(similarity.threshold, recall, max_hashes)
    sketch_schema = f"paragraphs ARRAY<{SKETCH_TYPE}>, stretches {SEGMENTS_TYPE}"
    sketch_udf = text_udf(
        partial(_sketch_texts, min_words, similarity, bands), sketch_schema
    )
    sketches = documents.select(row_key(), sketch_udf("text").alias("sketch"))
    sketches = materialize(sketches.select("row_key", "sketch.*"))

    paragraphs = sketches.selectExpr("row_key", "inline(paragraphs)")
    segments = sketches.selectExpr("row_key", "inline(stretches)")
    return (
        similar_classes(paragraphs, documents, similarity, block_items)
        .filter("row_key <> first.row_key OR start <> first.start")
        .select("row_key", "start", "end")
        .unionByName(repeated_windows(segments, documents, min_words))
        .groupBy("row_key")
        .agg(F.expr("sort_array(collect_set(struct(start, end))) AS spans"))
    )


def remove_duplicate_spans(documents: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, ``n_cuts``, ``n_chars_cut`` and deduplicated ``text``.

    Null text stays null, and a fully duplicated text may become empty. ``options`` are passed to
    ``repeated_spans``.
    """
    return (
        documents.select(row_key(), F.expr(TEXT))
        .join(repeated_spans(documents, **options), "row_key", "left")
        .withColumn("rest", remove_spans("text", "spans"))
        .selectExpr(
            "row_key.doc_id",
            "rest.n_cuts",
            "bigint(coalesce(length(text) - length(rest.text), 0)) AS n_chars_cut",
            "if(text IS NULL, NULL, rest.text) AS text",
        )
    )


def _sketch_texts(
    min_words: int, similarity: SimilarityConfig, bands: Bands, texts: pa.Array
) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    line_offsets = lengths_to_offsets(lines.value_lengths().to_numpy())
    # The space appended to each line replaces its newline, so byte offsets are preserved.
    words = Words(lines.flatten())
    hashes = words.hashes()
    text_starts = words.text_starts[line_offsets]

    first_word, end_word = _split_into_passages(words, hashes, line_offsets, min_words)
    first_line, last_line = (
        words.offsets.searchsorted(word, "right") - 1
        for word in (first_word, end_word - 1)
    )
    doc_starts = text_starts[line_offsets.searchsorted(first_line, "right") - 1]
    starts = np.where(
        words.offsets[first_line] == first_word,
        words.text_starts[first_line],
        words.starts[first_word],
    )
    ends = np.minimum(
        words.text_starts[last_line + 1], np.r_[words.starts, len(words.data)][end_word]
    )
    sets = similarity.sets(
        hashes[concat_ranges(first_word, end_word - first_word)], end_word - first_word
    )
    paragraphs = bands.sketches(
        sets, minhash(sets, bands.n_hashes), starts - doc_starts, ends - doc_starts
    )
    return to_struct_array(
        paragraphs=to_list_array(first_line.searchsorted(line_offsets), paragraphs),
        stretches=segment_texts(words, hashes, line_offsets, min_words),
    )


def _split_into_passages(
    lines: Words, hashes: np.ndarray, line_offsets: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word offsets of each long line and each chunk of short lines.

    A run of short lines is split between two words whose bigram hash is the minimum within
    ``min_words`` on either side, so no chunk is shorter than ``min_words``.
    """
    long_lines = np.flatnonzero(lines.counts >= min_words)
    boundaries = np.unique(
        lines.offsets[np.r_[line_offsets, long_lines, long_lines + 1]]
    )
    n_candidates = np.maximum(np.diff(boundaries) - 2 * min_words + 1, 0)
    splits = concat_ranges(
        boundaries[:-1] + min_words,
        n_candidates * ~np.isin(boundaries[:-1], lines.offsets[long_lines]),
    )
    bigram_hashes = mix64(rolling_hash(hashes, 2))
    for distance in range(1, min_words):
        before, current, after = (
            bigram_hashes[splits - 1 + shift] for shift in (-distance, 0, distance)
        )
        splits = splits[(current < before) & (current <= after)]
    boundaries = np.union1d(boundaries, splits)
    has_min_words = np.diff(boundaries) >= min_words
    return boundaries[:-1][has_min_words], boundaries[1:][has_min_words]

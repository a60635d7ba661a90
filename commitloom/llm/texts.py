"""Block-wise processing of texts as UTF-8 bytes and words. Null texts are treated as empty."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from commitloom.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)

BLOCK_BYTES = 1 << 20
# Fixed overhead added to each row's size, which also bounds the number of rows in a block.
ROW_BYTES = 256

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"
SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def make_fold_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    separators = set(separators)
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_FOLD_TABLE = make_fold_table(WHITESPACE)


def row_sizes(texts: pa.Array) -> np.ndarray:
    """Return each text's byte length plus the per-row overhead, for sizing blocks."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES


def iter_block_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices that group texts into blocks of about ``max_bytes`` without splitting a text."""
    return slice_by_size(row_sizes(texts), max_bytes)


def text_udf(
    func: Callable[..., pa.Array],
    return_type: DataType | str,
    max_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` per block to a text column and any extra columns."""

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        return pa.concat_arrays(
            func(
                texts[block].fill_null(""), *(column[block] for column in extra_columns)
            )
            for block in iter_block_slices(texts, max_bytes)
        )

    def apply_udf(text: Column | str, *extra_columns: Column | str) -> Column:
        text = F.col(text) if isinstance(text, str) else text
        return F.arrow_udf(apply_in_blocks, return_type)(
            text.cast("string"), *extra_columns
        )

    return apply_udf


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of non-null texts as a ragged array of ``(values, offsets)``."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """A block of texts tokenized into words.

    ``data`` holds the normalized bytes, with a space after each text, and ``text_starts`` holds
    each text's offset into it. Word ``i`` is ``data[starts[i]:ends[i]]``. The words form a ragged
    array with one row per text, described by ``offsets`` and ``counts``.
    """

    def __init__(self, texts: pa.Array, table: bytes = WHITESPACE_FOLD_TABLE):
        data, self.text_starts = utf8_buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        self.data = np.frombuffer(data.tobytes().translate(table) + b" " * 8, np.uint8)
        boundaries = np.flatnonzero(np.diff(self.data != SPACE, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = self.starts.searchsorted(self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its eight-byte parts."""
        lengths = self.ends - self.starts
        hashes = self._part_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_parts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_parts)
        part_offsets = 8 * concat_ranges(1, n_extra_parts)
        extra_hashes = self._part_hashes(
            self.starts[word_indices] + part_offsets,
            lengths[word_indices] - part_offsets,
        )
        np.add.at(hashes, word_indices, extra_hashes)
        return hashes

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Return the concatenated words, each followed by one space, and their byte offsets."""
        keep_mask = self.data != SPACE
        keep_mask[self.ends] = True
        return self.data[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )

    def _part_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        remaining_bytes = remaining_bytes.view(np.uint64)
        part = sliding_uint64_view(self.data)[starts] << 64 - 8 * np.minimum(
            remaining_bytes, 8
        )
        return mix64(part + remaining_bytes * GOLDEN_GAMMA)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: Column | str, spans: Column | str) -> Column:
    """Remove byte spans from a text and return a struct of the remaining ``text`` and ``n_cuts``.

    Overlapping spans are merged and count as one cut. Null spans remove nothing.
    """
    return text_udf(_remove_spans_batch, "text STRING, n_cuts BIGINT")(text, spans)


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, row_spans in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        merged_spans = merge_spans(
            (span["start"], span["end"]) for span in row_spans or ()
        )
        boundaries = [
            0,
            *(offset for span in merged_spans for offset in span),
            len(text),
        ]
        remaining_text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        rows.append((remaining_text, len(merged_spans)))
    return pa.array(rows, pa.struct({"text": pa.string(), "n_cuts": pa.int64()}))

"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from commitloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_row_indices,
    slice_by_size,
    concat_ranges,
)
from commitloom.llm.frames import DOC_ID, TEXT
from commitloom.llm.texts import SPACE, iter_block_slices, utf8_buffers

SEQUENCE_TOKENS = 2048
PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"

# Size of the text block within which words are deduplicated before tokenization.
WORD_BLOCK_BYTES = 40 << 20
BYTES_PER_CALL = 4 << 10
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``max_tokens``.

    Only documents over the limit are split, and every piece but the first is full. Returns
    ``doc_id``, ``piece``, ``start`` (token offset), ``length`` and ``ids`` (little-endian uint32).
    A null or empty text yields only the end id. Input rows are not deduplicated.

    The tokenizer must be a byte-level BPE; the default is ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    definition = path.read_text(encoding="utf-8")
    if not _splits_before_spaces(json.loads(definition)):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    tokenize_partition = partial(_tokenize_and_split, definition, max_tokens, end_id)
    return documents.selectExpr(DOC_ID, TEXT).mapInArrow(
        tokenize_partition, PIECES_SCHEMA
    )


def _splits_before_spaces(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            definition[step] for step in ("normalizer", "truncation", "padding")
        )
    )


class WordTokenizer:
    """Tokenizer wrapper that produces identical ids but encodes each distinct word only once.

    A byte-level BPE always starts a new token at the last whitespace before other characters, so
    a text can be split there into words whose token ids are independent of context.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.arange(256) > SPACE
        self._opens_word[list(UNICODE_SPACE_LEAD_BYTES)] = False
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._opens_word[token.content.encode()[0]] = False

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the slice, flattened token ids and per-text offsets for each block of texts."""
        words, word_offsets = self._words(texts)
        ids_by_word = self._ids_of(words.dictionary)
        for block in iter_block_slices(texts):
            offsets = word_offsets[block.start : block.stop + 1]
            ids = ids_by_word.take(words.indices[offsets[0] : offsets[-1]])
            yield block, ids.values.to_numpy(), ids.offsets.to_numpy()[
                offsets - offsets[0]
            ]

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, text_offsets = utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == SPACE) | (data[:-1] == ord("\n"))
        is_boundary[:-2] &= self._opens_word[data[1:]]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        return words.dictionary_encode(), boundaries.searchsorted(text_offsets)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(words).to_numpy()
        id_chunks = [np.empty(0, np.uint32)]
        for word_slice in slice_by_size(sizes, BYTES_PER_CALL):
            word_list = words[word_slice].to_numpy(zero_copy_only=False).tolist()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [word_list], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(id_chunks)
        return to_list_array(
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(
                lengths_to_offsets(sizes)
            ),
            ids,
        )


def _tokenize_and_split(
    definition: str, max_tokens: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or WordTokenizer(definition)
        for batch_slice in iter_block_slices(batch["text"], WORD_BLOCK_BYTES):
            doc_ids, texts = batch[batch_slice].columns
            for block, ids, offsets in tokenizer.encode(texts.fill_null("")):
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield _pieces(
                    doc_ids[block], terminated_ids, np.diff(offsets) + 1, max_tokens
                )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, n_tokens: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-n_tokens // max_tokens)
    row_idx = parent_row_indices(n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    end = n_tokens[row_idx] - max_tokens * (n_pieces[row_idx] - 1 - piece_idx)
    start = np.maximum(end - max_tokens, 0)
    buffers = map(
        pa.py_buffer,
        (4 * lengths_to_offsets(end - start).astype(np.int32), ids.astype("<u4")),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(pa.binary(), len(row_idx), [None, *buffers]),
        }
    )

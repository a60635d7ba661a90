"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are interleaved with one bit per language in each slot, so the AND of an n-gram's
slots is a bitmask of the languages that contain it. A text is assigned to the language with the
most hits, after subtracting the expected false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitloom.functions.sql import exprs
from commitloom.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    mix64,
    parent_row_indices,
    to_struct_array,
)
from commitloom.llm.frames import TEXT
from commitloom.llm.texts import Words, iter_block_slices, make_fold_table, text_udf
from commitloom.sources.scratch import materialize, scratch_scope

UNDETERMINED_LANG = "und"
NGRAM_BYTES = (3, 5)
N_PROBES = 3
COUNT_BLOCK_BYTES = 4 << 20
MAX_FILTER_BYTES = 128 << 20
MIN_SLOT_BITS = 21
SLOTS_PER_NGRAM = 16
SEGMENT_SLOTS = 1 << 18
SEGMENT_SCHEMA = "lang STRING, segment BIGINT, bits BINARY"

NON_LETTER_FOLD_TABLE = make_fold_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``, most common first, packed eight per row of ``slots``."""

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, text: Column) -> Column:
        """Predict the language of the whole text as a struct of ``lang`` and ``score``.

        The score is that language's fraction of the corrected hits. Returns ``und`` with score 0
        if the text is null or has no letters, or if no languages were trained. Ties, such as for
        an unseen script, resolve to the most common language.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED_LANG).alias("lang"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        prediction = text_udf(self._decide, "lang STRING, score DOUBLE")(text)
        return F.when(text.rlike(r"\p{L}"), prediction).otherwise(undetermined)

    def corrected_hits(self, texts: pa.Array) -> np.ndarray:
        """Estimate n-gram matches per text and language, correcting for false positives."""
        hits = np.zeros((len(texts), len(self.slots), 8))
        n_ngrams = np.zeros((len(texts), 1))
        for ngrams, counts in _extract_ngrams(texts):
            probes, histogram_offsets = _probe_indices(
                ngrams, self.slots.shape[1]
            ), 256 * parent_row_indices(counts)
            for row, slots in enumerate(self.slots):
                masks = np.bitwise_and.reduce([slots.take(probe) for probe in probes])
                histograms = np.bincount(
                    histogram_offsets + masks, minlength=256 * len(texts)
                )
                hits[:, row] += histograms.reshape(-1, 256) @ BITS_OF_BYTE
            n_ngrams[:, 0] += counts
        hits = hits.reshape(len(texts), -1)
        fp_rates = self.false_positive_rates
        return np.maximum(
            0, hits[:, : len(fp_rates)] - n_ngrams * fp_rates
        ) / np.maximum(1 - fp_rates, 1e-9)

    def _decide(self, texts: pa.Array) -> pa.Array:
        hits = self.corrected_hits(texts)
        return to_struct_array(
            lang=pa.array(self.languages).take(hits.argmax(axis=1)),
            score=hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1),
        )


def train_language_filters(
    documents: DataFrame, slot_bits: int | None = None, min_ratio: float = 0.2
) -> LanguageFilters:
    """Train the Bloom filters on all rows with a non-null ``text`` and ``lang``.

    An n-gram, however rare, is characteristic of a language if its relative frequency there is at
    least ``min_ratio`` times its highest in any language. This excludes quoted foreign text.
    Duplicate rows are counted every time they occur.

    Each filter has ``2 ** slot_bits`` slots. By default, filters are sized for the language with
    the most characteristic n-grams, capped by ``MAX_FILTER_BYTES``. Raises ``ValueError`` if the
    filters would exceed that limit or have fewer slots than n-grams.
    """
    labelled = documents.selectExpr("string(lang) AS lang", TEXT).dropna()
    max_languages = 8 * MAX_FILTER_BYTES >> (slot_bits or MIN_SLOT_BITS)
    with scratch_scope():
        partial_counts = labelled.mapInArrow(
            _count_ngrams, "lang STRING, gram BIGINT, n BIGINT"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = materialize(counts.groupBy("lang").agg(F.sum("n").alias("total")))
        if totals.count() > max_languages:
            raise ValueError(f"The filters can hold only {max_languages} languages.")
        selected_ngrams = materialize(
            counts.join(F.broadcast(totals), "lang")
            .select(
                "*",
                *exprs("n / total / max(n / total) OVER (PARTITION BY gram) AS ratio"),
            )
            .filter(f"ratio >= {min_ratio}")
            .select("lang", "total", "gram")
        )
        lang_stats = (
            selected_ngrams.groupBy("lang", "total")
            .agg(F.expr("count(*) AS n_grams"))
            .collect()
        )
        n_rows = -(-len(lang_stats) // 8)
        max_ngrams = max((row.n_grams for row in lang_stats), default=0)
        n_slots = 1 << (slot_bits or _choose_slot_bits(max_ngrams, n_rows))
        if max_ngrams > n_slots:
            raise ValueError(
                f"Filters of {n_slots} slots cannot hold {max_ngrams} n-grams."
            )
        segments = (
            selected_ngrams.mapInArrow(
                partial(_hash_ngrams_to_slots, n_slots),
                "lang STRING, segment BIGINT, slot BIGINT",
            )
            .groupBy("lang", "segment")
            .applyInArrow(_build_filter_segment, SEGMENT_SCHEMA)
            .collect()
        )
    languages = [
        row.lang for row in sorted(lang_stats, key=lambda row: (-row.total, row.lang))
    ]
    slots = np.zeros((n_rows, n_slots), np.uint8)
    n_set_bits = np.zeros(len(languages))
    for row in segments:
        lang_index = languages.index(row.lang)
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))[:n_slots]
        slots[lang_index // 8, row.segment * SEGMENT_SLOTS :][: len(bits)] |= (
            bits << 7 - lang_index % 8
        )
        n_set_bits[lang_index] += bits.sum()
    return LanguageFilters(languages, slots, (n_set_bits / n_slots) ** N_PROBES)


def _choose_slot_bits(n_ngrams: int, n_rows: int) -> int:
    target_bits = max(MIN_SLOT_BITS, (SLOTS_PER_NGRAM * n_ngrams).bit_length())
    return min(target_bits, (MAX_FILTER_BYTES // max(n_rows, 1)).bit_length() - 1)


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the integer-encoded n-grams and their count per text, for each n-gram size.

    Texts are normalized to lowercase words, separated and surrounded by single spaces. Normalized
    text has no zero bytes, so n-grams of different sizes never encode to the same integer.
    """
    words = Words(pc.utf8_lower(texts), NON_LETTER_FOLD_TABLE)
    joined, word_offsets = words.joined()
    text_ends = word_offsets[words.offsets[1:]]
    windows = sliding_uint64_view(np.frombuffer(b" " + joined + bytes(7), np.uint8))[
        :-1
    ].copy()
    for size in NGRAM_BYTES:
        in_bounds = np.ones(len(windows), bool)
        for distance in range(1, size - 1):
            in_bounds[text_ends[text_ends >= distance] - distance] = False
        counts = np.maximum(np.diff(text_ends, prepend=0) - size + 2, 0)
        yield windows[in_bounds] & (1 << 8 * size) - 1, counts


def _probe_indices(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    hashes = mix64(ngrams)
    shift = 65 - n_slots.bit_length()
    multipliers = (pow(GOLDEN_GAMMA, probe, 2**64) for probe in range(N_PROBES))
    return [(hashes * multiplier >> shift).view(np.int64) for multiplier in multipliers]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for block in iter_block_slices(texts, COUNT_BLOCK_BYTES):
                for ngrams, _ in _extract_ngrams(texts[block]):
                    unique_ngrams, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "gram": unique_ngrams,
                            "n": counts,
                        }
                    )


def _hash_ngrams_to_slots(
    n_slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for probe in _probe_indices(batch["gram"].to_numpy().view(np.uint64), n_slots):
            segment, slot = np.divmod(probe, SEGMENT_SLOTS)
            yield pa.record_batch(
                {"lang": batch["lang"], "segment": segment, "slot": slot}
            )


def _build_filter_segment(probed: pa.Table) -> pa.Table:
    """Build one filter segment. Segmenting avoids loading all of a language's n-grams in a task."""
    bits = np.zeros(SEGMENT_SLOTS, bool)
    bits[probed["slot"].to_numpy()] = True
    segment = probed.select(["lang", "segment"])[:1]
    return segment.append_column("bits", [[np.packbits(bits).tobytes()]])

"""Tests that substring deduplication removes only duplicate paragraphs and passages."""

from itertools import batched, pairwise
from random import Random

import pyarrow as pa
import pytest

from commitloom.llm.arrays import mix64, rolling_hash
from commitloom.llm.substring_dedup import remove_duplicate_spans
from commitloom.llm.texts import Words
from tests.comparing import sort_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    brute_force_components,
    documents,
    replace_words,
    make_text,
    get_shingles,
    words_of,
)

PASSAGE = make_text("passage", 50)
PHRASE = make_text("phrase", 49)


def make_paragraph_variants() -> list[str]:
    """Build groups of edited paragraphs. Dissimilar variants share at most 25 consecutive words."""
    edits = [(), (49,), (45, 52), (24, 50, 75), (24, 48, 50, 75), (10, 30, 47, 70, 90)]
    return [
        replace_words(make_text(n, 98), *positions)
        for n in range(10)
        for positions in edits
    ]


@pytest.fixture(scope="module")
def results(spark):
    rows = [
        (n, f"Ünique {n}\n{text}\n{n} ends")
        for n, text in enumerate(make_paragraph_variants())
    ]
    rows += [
        (n, f"{make_text(n, n)} {n} {PASSAGE} {n} {make_text(-n, 70)}")
        for n in range(100, 130)
    ]
    rows += [
        (200 + n, f"{PHRASE}\n{n} {make_text(('c', n), 60)} {n} {PHRASE}")
        for n in range(10)
    ]
    rows += [
        (300, f"{make_text('twice', 50)}\nbetween\n{make_text('twice', 50).upper()}")
    ] * 2
    rows += [
        (400 + n, make_text("long", 150_000)) for n in range(2)
    ] + EDGE_CASE_DOCUMENTS
    return remove_duplicate_spans(documents(spark, rows)).collect()


def filter_by_doc_id_range(results, start, end):
    return sorted(row for row in results if row.doc_id in range(start, end))


def test_paragraph_dedup_matches_brute_force(results):
    shingle_sets = [set(get_shingles(text)) for text in make_paragraph_variants()]
    clusters = brute_force_components(
        shingle_sets, lambda x, y: 5 * len(x & y) >= 4 * len(x | y)
    )
    duplicate_ids = {index for cluster in clusters for index in cluster[1:]}
    assert len(duplicate_ids) == 30
    for n, (row, text) in enumerate(
        zip(
            filter_by_doc_id_range(results, 0, 100),
            make_paragraph_variants(),
            strict=True,
        )
    ):
        assert (
            row.text
            == f"Ünique {n}\n{'' if n in duplicate_ids else text + '\n'}{n} ends"
        )


def test_embedded_passage_is_kept_only_in_first_document(results):
    first, *others = filter_by_doc_id_range(results, 100, 200)
    assert first.n_cuts == 0 and PASSAGE in first.text
    for n, row in enumerate(others, 101):
        assert (
            row.n_cuts == 1
            and row.text == f"{make_text(n, n)} {n}  {n} {make_text(-n, 70)}"
        )


def make_text_from_excerpts(rng: Random) -> str:
    """Join random excerpts of shared texts, some periodic, and wrap at 20 words per line."""
    sources = [
        make_text("one", 200),
        make_text("two", 200),
        "lä " * 200,
        "tick tack tock " * 70,
    ]
    words = []
    for _ in range(rng.randint(1, 4)):
        start = rng.randrange(150)
        words += rng.choice(sources).split()[start : start + rng.randint(30, 110)]
        words += make_text(rng.random(), rng.choice([0, 1, 30])).split()
    separators = (
        "\n" if n % 20 == 19 else rng.choice([" ", " \t"]) for n in range(len(words))
    )
    return "".join(
        rng.choice([word, word.title()]) + sep for word, sep in zip(words, separators)
    )


def get_unit_ranges(text: str) -> list[range]:
    """Return the word index range of each deduplication unit. Assumes all lines are short."""
    hashes = Words(pa.array([text])).hashes()
    boundary_hashes = [None, *mix64(rolling_hash(hashes, 2)).tolist()]
    candidates = range(50, len(hashes) - 49)
    local_minima = [
        i
        for i in candidates
        if i == min(range(i - 49, i + 50), key=boundary_hashes.__getitem__)
    ]
    return [
        range(*bounds)
        for bounds in pairwise([0, *local_minima, len(hashes)])
        if len(hashes) >= 50
    ]


def repeated_unit_positions(texts: list[str]) -> list[set[int]]:
    """Return, per text, the word positions in units that are near-duplicates of an earlier unit."""
    units = [
        (n, unit) for n, text in enumerate(texts) for unit in get_unit_ranges(text)
    ]
    shingle_sets = [
        set(get_shingles(texts[n])[unit.start : unit.stop - 4]) for n, unit in units
    ]
    positions = [set() for _ in texts]
    for _, *duplicate_ids in brute_force_components(
        shingle_sets, lambda x, y: 5 * len(x & y) >= 4 * len(x | y)
    ):
        for n, unit in map(units.__getitem__, duplicate_ids):
            positions[n].update(unit)
    return positions


def test_exact_substring_dedup_matches_brute_force(spark):
    texts = [make_text_from_excerpts(Random(n % 70)) for n in range(80)]
    seen, expected = set(), []
    for words, near_dup_positions in zip(
        map(words_of, texts), repeated_unit_positions(texts)
    ):
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        exact_dup_positions = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(50)
        }
        expected.append(
            [
                word
                for i, word in enumerate(words)
                if i not in exact_dup_positions | near_dup_positions
            ]
        )
        seen.update(windows)
    actual = (
        remove_duplicate_spans(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert 20 < sum(row.n_cuts > 0 for row in actual) < 80
    assert [words_of(row.text) for row in actual] == expected


def wrap_lines(text: str, words_per_line: int) -> str:
    return "\n".join(map(" ".join, batched(text.split(" "), words_per_line)))


def test_removes_near_duplicates_in_short_lines_regardless_of_wrapping(spark):
    note = make_text("note", 96)
    report = make_text("report", 3_000)
    texts = [
        wrap_lines(note, 24),
        wrap_lines(report, 12),
        wrap_lines(replace_words(note, 20, 48, 70), 24),
        wrap_lines(replace_words(note, 47), 24),
        wrap_lines(
            f"{make_text('lead', 7)} {replace_words(report, *range(25, 3_000, 50))}", 9
        ),
    ]
    actual = (
        remove_duplicate_spans(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual[:4]] == [*texts[:3], ""]
    # No 50-word window matches exactly, and the edits put some units below the similarity threshold.
    assert len(words_of(actual[4].text)) < 2_000


def test_keeps_duplicates_below_minimum_length(results):
    assert [row.n_chars_cut for row in filter_by_doc_id_range(results, 200, 300)] == [
        0
    ] * 10


def test_removes_duplicate_paragraph_within_document(results):
    expected_text = f"{make_text('twice', 50)}\nbetween\n"
    assert [row.text for row in filter_by_doc_id_range(results, 300, 400)] == [
        expected_text
    ] * 2


def test_long_duplicate_document_becomes_empty(results):
    assert [row.text for row in filter_by_doc_id_range(results, 400, 500)] == [
        make_text("long", 150_000),
        "",
    ]


def test_edge_case_documents_are_unchanged(results):
    edge_case_rows = sort_rows(
        row for row in results if row.doc_id is None or row.doc_id < 0
    )
    assert edge_case_rows == sort_rows(
        (doc_id, 0, 0, text) for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()

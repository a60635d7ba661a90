"""Tests for reconstructing threads from quoted text alone. All messages are synthetic."""

from random import Random

from commitloom.llm.quotations import conversations, parse
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import make_text, table

MESSAGE_SCHEMA = "message_id BIGINT, sent_at BIGINT, author STRING, text STRING"
QUESTION = "Does anybody know a good bakery? It should be open on Sundays."


def collect_thread_rows(spark, rows, schema=MESSAGE_SCHEMA):
    threads_df = conversations(table(spark, schema, rows))
    return collect_sorted_rows(
        threads_df.select(
            "message_id", "parent_id", "conversation_id", "turn", "position"
        )
    )


def test_parse_strips_quotes_and_attribution_lines():
    text, passages = parse(
        "On Monday, Kim wrote:\r\n> Sam wrote:\r\n> > first\r\n>> more\r\n>\r\n> second\r\n\r\n"
        "I agree: 2 > 1.\n  indented\n\n> third\nThis is what I wrote:"
    )
    assert text == "I agree: 2 > 1.\n  indented\n\nThis is what I wrote:"
    assert sorted((depth, n_chars) for depth, _, n_chars in passages if depth) == [
        (1, len("third")),
        (1, len("second")),
        (2, len("first more")),
    ]


def test_rewrapped_trimmed_and_nested_quotes_resolve_to_parent(spark):
    rows = [
        (1, 10, "a", QUESTION),
        (
            2,
            30,
            "b",
            "> DOES anybody know a good\n> bakery? It should be open on  Sundays.\nNo.",
        ),
        (3, 20, "c", "> It should be open on Sundays.\n\nThe one by the station is."),
        (4, 25, "a", f"> > {QUESTION}\n> The one by the station is.\nThanks."),
        (
            5,
            40,
            "d",
            f"> > {QUESTION}\n> A message that is not in the archive.\nRight.",
        ),
        (6, 5, "e", f"> {QUESTION}\nThis is dated before what it quotes."),
        (7, 22, "f", "Thanks."),
        (8, 50, "c", "> Thanks.\nYou are welcome."),
    ]
    assert collect_thread_rows(
        spark, rows, MESSAGE_SCHEMA.replace("at BIGINT", "at TIMESTAMP")
    ) == [
        (1, None, 1, 0, 0),
        (2, 1, 1, 1, 2),
        (3, 1, 1, 1, 1),
        (4, 3, 1, 2, 4),
        (5, 1, 1, 1, 3),
        (6, None, 6, 0, 0),
        (7, None, 7, 0, 0),
        (8, 4, 1, 3, 5),
    ]


def test_reconstructs_deep_and_wide_threads(sliced_spark):
    deep_thread = [
        (n, n, "a", f"> {make_text(n - 1, 5)}\n{make_text(n, 5)}") for n in range(20)
    ]
    wide_thread = [
        (100, 0, "b", QUESTION),
        *((n, n, "c", f"> {QUESTION}\nYes.") for n in range(101, 400)),
    ]
    assert collect_thread_rows(sliced_spark, deep_thread + wide_thread) == sort_rows(
        [
            *((n, n - 1 if n else None, 0, n, n) for n in range(20)),
            (100, None, 100, 0, 0),
            *((n, 100, 100, 1, n - 100) for n in range(101, 400)),
        ]
    )


def test_shared_footer_does_not_cause_wrong_parent_match(spark):
    footer = make_text("footer", 40)
    rows = [
        (1, 1, "a", f"Lunch?\n\n{footer}"),
        (2, 2, "b", f"The printer is broken.\n\n{footer}"),
        (3, 3, "c", f"> Lunch?\n>\n> {footer}\nYes."),
    ]
    assert collect_thread_rows(spark, rows) == [
        (1, None, 1, 0, 0),
        (2, None, 2, 0, 0),
        (3, 1, 1, 1, 1),
    ]


def test_identical_replies_are_disambiguated_by_quoted_context(sliced_spark):
    rows, expected = [], []
    for n in range(100):
        first = f"{make_text(n, 8)}."
        second = f"{make_text(-n - 1, 8)}?"
        quoted_text = second if n % 2 else f"{first} {second}"
        rows += [
            (n, n, "a", f"{first} {second}"),
            (100 + n, 100 + n, "b", f"> {first} {second}\nThanks."),
            (200 + n, 200 + n, "a", f"> > {quoted_text}\n> Thanks.\nYou are welcome."),
        ]
        expected += [
            (n, None, n, 0, 0),
            (100 + n, n, n, 1, 1),
            (200 + n, 100 + n, n, 2, 2),
        ]
    assert collect_thread_rows(sliced_spark, rows) == sort_rows(expected)


def test_parent_ids_match_brute_force(sliced_spark):
    rng = Random(0)
    passage_pool = [make_text(n, 1 + n % 4) for n in range(40)]

    def make_message() -> str:
        depths = rng.choices([0, 1, 2, 3], [4, 3, 2, 1], k=rng.randint(1, 7))
        passages = rng.choices(
            passage_pool, [(n + 1) ** -1.5 for n in range(40)], k=len(depths)
        )
        return "\n\n".join(
            ">" * depth + passage for depth, passage in zip(depths, passages)
        )

    texts = [make_message() for _ in range(300)]
    passage_sets = [set(parse(text)[1]) for text in texts]

    def find_parent(reply_id: int) -> int | None:
        candidates = []
        for level in (1, 2, 3):
            shifted_passages = {
                (depth - level, *rest) for depth, *rest in passage_sets[reply_id]
            }
            for candidate_id in range(reply_id):
                common = shifted_passages & passage_sets[candidate_id]
                if n_authored_chars := sum(
                    n_chars for depth, _, n_chars in common if depth == 0
                ):
                    candidates.append(
                        (
                            -level,
                            n_authored_chars,
                            sum(n for *_, n in common),
                            candidate_id,
                        )
                    )
        return max(candidates)[-1] if candidates else None

    actual = collect_thread_rows(
        sliced_spark, [(n, n, "a", text) for n, text in enumerate(texts)]
    )
    assert [row[:2] for row in actual] == sort_rows(
        (n, find_parent(n)) for n in range(len(texts))
    )


def test_handles_edge_case_messages(spark):
    long_text = make_text("long", 200_000)
    rows = [
        (1, 1, None, None),
        (2, 1, "a", ""),
        (3, None, "a", long_text),
        (None, 0, "a", f">{long_text}"),
    ]
    rows += [(4, 7, "a", "twice")] * 2 + [
        (5, 7, "a", "> twice"),
        (6, 7, "a", "self\n> self"),
    ]
    assert collect_thread_rows(spark, rows) == sort_rows(
        [
            *((n, None, n, 0, 0) for n in (1, 2, 3, 4, 4, 6)),
            (None, 3, 3, 1, 1),
            (5, 4, 4, 1, 1),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_thread_rows(spark, []) == []

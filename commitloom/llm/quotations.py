"""Reconstruct email or forum threads from quoted text.

A line's quote depth is its number of leading ``>`` markers. Lines at the same depth form
paragraphs. Each paragraph and each of its longer sentences is a passage, hashed after normalizing
case and line wrapping. A reply's parent is the earlier message that authored most of the text
quoted at the shallowest depth. Ties, such as multiple copies of "Thanks.", are broken by how much
of the reply's nested quotes the candidate also quotes, and then in favor of the latest message.
"""

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from commitloom.functions.sql import MAX_LONG, MIN_LONG, exprs
from commitloom.llm.frames import stored
from commitloom.llm.texts import text_udf
from commitloom.operators.joins import lookup, union_by_name
from commitloom.operators.scan import max_before, running_sum, with_running_aggregates
from commitloom.sources.scratch import materialize

MIN_SENTENCE_CHARS = 20

QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*>)*")
ATTRIBUTION_PATTERN = re.compile(r"\b(?:wrote|writes|said):\s*$")
SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?]) ")

PASSAGE_TYPE = pa.struct(
    {"depth": pa.int32(), "passage": pa.int64(), "n_chars": pa.int64()}
)
PARSED_MESSAGE_TYPE = pa.struct(
    {"text": pa.string(), "passages": pa.list_(PASSAGE_TYPE)}
)
ORDER = ["sent_at", "tie", "node"]


@stored
def conversations(messages: DataFrame) -> DataFrame:
    """Thread rows of ``message_id``, ``sent_at`` (a number or timestamp), ``author`` and ``text``.

    Returns one row per input row, with quotes and their "... wrote:" attribution lines stripped
    from ``text``. ``conversation_id`` is the id of the thread's root message. ``parent_id`` is the
    id of the message replied to or, if that is missing, of the nearest ancestor found in a nested
    quote. ``turn`` is the reply depth from the root. ``position`` is the zero-based index within
    the thread, ordered by turn and then time, so every reply comes after its parent.

    A message with no matching quotes, including one with null or empty text, starts a conversation.
    Null timestamps sort first, and ties are ordered by id, nulls last. Duplicate rows are treated
    as separate messages, and a reply is linked to one of them.
    """
    is_timestamp = "timestamp" in dict(messages.select("sent_at").dtypes)["sent_at"]
    sent_at_expr = (
        "unix_micros(timestamp(sent_at))" if is_timestamp else "bigint(sent_at)"
    )
    parsed = materialize(
        messages.select(
            *exprs(
                "message_id", "author", f"nvl({sent_at_expr}, {MIN_LONG}L) AS sent_at"
            ),
            F.expr(f"nvl(bigint(message_id), {MAX_LONG}) AS tie"),
            F.monotonically_increasing_id().alias("node"),
            text_udf(_parse_block, from_arrow_type(PARSED_MESSAGE_TYPE))("text").alias(
                "parsed"
            ),
        )
    )
    parents = _find_parents(parsed)
    threaded = (
        parsed.select("message_id", *ORDER)
        .join(_with_roots(parents), "node", "left")
        .selectExpr(
            *ORDER,
            "parent_id",
            "nvl(root.node, node) AS thread",
            "if(root IS NULL, message_id, root.message_id) AS conversation_id",
            "nvl(turn, 0) AS turn",
        )
    )
    ordered = with_running_aggregates(
        materialize(threaded), ["thread"], ["turn", *ORDER], number=running_sum("1")
    )
    return ordered.join(parsed.drop("sent_at", "tie"), "node").selectExpr(
        "conversation_id",
        "number - 1 AS position",
        "turn",
        "message_id",
        "parent_id",
        "author",
        "parsed.text",
    )


def parse(message: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return a message's unquoted text and the depth, hash and length of each distinct passage."""
    lines = []
    for line in message.replace("\r\n", "\n").split("\n"):
        prefix = QUOTE_PREFIX_PATTERN.match(line)[0]
        lines.append((prefix.count(">"), line[len(prefix) :]))
    sections = [
        (depth, [line for _, line in group])
        for depth, group in groupby(lines, lambda x: x[0])
    ]

    unquoted_parts, passages = [], set()
    for (depth, section_lines), (next_depth, _) in zip(
        sections, [*sections[1:], (0, [])]
    ):
        body = "\n".join(section_lines).rstrip()
        if next_depth > depth and ATTRIBUTION_PATTERN.search(body.rpartition("\n")[2]):
            body = body.rpartition("\n")[0].rstrip()
        if body and depth == 0:
            unquoted_parts.append(body.lstrip("\n"))
        for passage in _split_passages(body):
            passages.add(
                (depth, xxhash.xxh3_64_intdigest(passage.encode()) >> 1, len(passage))
            )
    return "\n\n".join(unquoted_parts), sorted(passages)


def _split_passages(body: str) -> Iterator[str]:
    for has_text, lines in groupby(body.split("\n"), lambda line: bool(line.strip())):
        if has_text:
            paragraph = " ".join(" ".join(lines).casefold().split())
            yield paragraph
            sentences = SENTENCE_END_PATTERN.split(paragraph)
            yield from (
                sentence
                for sentence in sentences
                if len(sentence) >= MIN_SENTENCE_CHARS
            )


def _parse_block(texts: pa.Array) -> pa.Array:
    return pa.array(map(parse, texts.to_pylist()), PARSED_MESSAGE_TYPE)


@stored
def _find_parents(parsed: DataFrame) -> DataFrame:
    """Return the ``parent`` of each ``node`` that has one.

    A ``circle`` is a posting list: the messages that contain a passage at a given depth. Each reply
    searches its shortest list first, which is enough if one member contains all the quoted text.
    A longer list is also searched if a message outside the shorter ones could still score at least
    as high, so the best candidate is never missed.
    """
    passages = parsed.selectExpr(*ORDER, "message_id", "inline(parsed.passages)")
    circles = materialize(
        passages.groupBy("depth", "passage").agg(
            *exprs("bit_xor(xxhash64(node)) AS circle", "count(*) AS n_holders"),
            F.min(F.struct(*ORDER)).alias("first"),
        )
    )
    members = materialize(
        lookup(passages, circles, ["depth", "passage"], "inner")
        .select(*ORDER, "message_id", "circle")
        .distinct()
    )
    matches = _with_best_candidate(_collect_parent_evidence(passages, circles), members)
    unresolved = materialize(
        matches.where("size(clues) > 1")
        .withColumn("start", F.expr("explode(sequence(2, size(clues)))"))
        .withColumn("clues", F.expr("slice(clues, start, size(clues))"))
        .where(f"{_evidence_weight('clues')} >= best.weight")
        .select(*ORDER, "clues")
    )
    if not unresolved.isEmpty():
        matches = union_by_name(matches, _with_best_candidate(unresolved, members))
    return matches.groupBy("node").agg(F.max("best")["source"].alias("parent"))


@stored
def _collect_parent_evidence(passages: DataFrame, circles: DataFrame) -> DataFrame:
    """Collect each reply's posting lists into ``clues``, shortest first, with character counts.

    ``wrote`` counts the shallowest matched quote, which is the parent's own text. ``quoted`` counts
    deeper quotes, which the parent was itself quoting.
    """
    has_earlier_match = F.col("first") < F.struct(*ORDER)
    quotes = passages.where("depth > 0")
    min_depths = (
        lookup(quotes, circles.where("depth = 0").drop("depth"), ["passage"], "inner")
        .where(has_earlier_match)
        .groupBy("node")
        .agg(F.min("depth").alias("level"))
    )
    parent_passages = (
        quotes.join(min_depths, "node")
        .where("depth >= level")
        .withColumn("depth", F.expr("depth - level"))
    )
    return (
        lookup(parent_passages, circles, ["depth", "passage"], "inner")
        .where(has_earlier_match)
        .groupBy(*ORDER, "n_holders", "circle")
        .agg(
            F.expr("sum(if(depth = 0, n_chars, 0)) AS wrote"),
            F.expr("sum(if(depth > 0, n_chars, 0)) AS quoted"),
        )
        .groupBy(*ORDER)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(n_holders, circle, wrote, quoted))) AS clues"
            )
        )
    )


@stored
def _with_best_candidate(replies: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``best``, the earlier message in the first posting list that best matches all ``clues``.

    Replies with identical evidence share a ``search`` key, so each candidate is scored once per
    key. An as-of scan matches replies to candidates, which avoids a many-to-many join between the
    copies of a text and their replies.
    """
    replies = replies.withColumn("search", F.xxhash64("clues"))
    searches = replies.selectExpr(
        "search", "clues", "clues[0].circle AS circle"
    ).distinct()
    memberships = members.groupBy("node").agg(F.collect_list("circle").alias("circles"))
    weight_expr = _evidence_weight(
        "filter(clues, clue -> array_contains(circles, clue.circle))"
    )
    source_expr = f"struct({', '.join(ORDER)}, message_id) AS source"
    candidates = lookup(
        members.join(searches, "circle"), memberships, ["node"], "inner"
    ).selectExpr(
        "search", *ORDER, f"struct({weight_expr} AS weight, {source_expr}) AS offer"
    )
    combined = materialize(
        union_by_name(replies, candidates).selectExpr(
            "*", "int(clues IS NULL) AS is_offer"
        )
    )
    return (
        with_running_aggregates(
            combined, ["search"], [*ORDER, "is_offer"], best=max_before("offer")
        )
        .where("is_offer = 0")
        .select(*ORDER, "clues", "best")
    )


def _evidence_weight(evidence_expr: str) -> str:
    """Build SQL that scores evidence by authored characters, with quoted ones as a tiebreaker."""
    sums = (
        f"aggregate({evidence_expr}, 0L, (n, each) -> n + each.{field})"
        for field in ("wrote", "quoted")
    )
    return f"array({', '.join(sums)})"


def _with_roots(parents: DataFrame) -> DataFrame:
    """Resolve each reply's ``root`` and ``turn`` by pointer jumping.

    Each iteration doubles the ancestor distance and sets aside replies that have reached a root.
    """
    pending = parents.selectExpr(
        "node",
        "parent.message_id AS parent_id",
        "parent AS root",
        "1L AS turn",
        "false AS at_root",
    )
    resolved = []
    while not (resolved and pending.isEmpty()):
        ancestors = union_by_name(pending, *resolved).selectExpr(
            "struct(node, root, turn, at_root) AS above"
        )
        updated = materialize(
            pending.join(
                ancestors, F.expr("root.node = above.node"), "left"
            ).selectExpr(
                "node",
                "parent_id",
                "nvl(above.root, root) AS root",
                "turn + nvl(above.turn, 0) AS turn",
                "nvl(above.at_root, true) AS at_root",
            )
        )
        pending = updated.where("NOT at_root")
        resolved.append(updated.where("at_root"))
    return union_by_name(*resolved)

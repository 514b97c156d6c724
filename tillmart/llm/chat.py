"""Formatting conversations as training texts that provably parse back to their turns, on built-in functions alone.

    conversation = "<s>" turn*
    turn         = "<<SYS>>" text "<</SYS>>" | "[INST]" text "[/INST]" | "[RESP]" text "</s>"
                 | "[ROLE]" role newline text "[/ROLE]"

A message that quotes a control string could end its own turn and forge another. So every turn is rendered, parsed
again and compared with its source, and escaped more strongly until the two are identical. Ordinary text, including
``a < b`` and ``R&D``, is left as it was written.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.frames import evaluate_once
from tillmart.llm.expressions import code_point_count, cut, ends, let, byte_count

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[RESP]", "</s>"),
}
FALLBACK_DELIMITERS = ("[ROLE]", "[/ROLE]")
CONTROL_TOKENS = (
    BOS_TOKEN,
    *(
        mark
        for pair in (*ROLE_DELIMITERS.values(), FALLBACK_DELIMITERS)
        for mark in pair
    ),
)
# How a character is written where it would be misread. The ampersand comes last, as it is unescaped last.
ENTITIES = {"<": "&lt;", "[": "&#91;", "\n": "&#10;", "&": "&amp;"}

_CONTROL_LOOKAHEAD = f"(?={'|'.join(map(re.escape, CONTROL_TOKENS))})"
_ENTITY_LOOKAHEAD = f"(?={'|'.join(map(re.escape, ENTITIES.values()))})"


def _escape_at(text: Column, place: str, characters: str) -> Column:
    return reduce(
        lambda so_far, one: F.regexp_replace(
            so_far, place + re.escape(one), ENTITIES[one]
        ),
        characters,
        text,
    )


def _escape_controls(text: Column) -> Column:
    return _escape_at(text, _CONTROL_LOOKAHEAD, "<[")


def _escape_fully(text: Column) -> Column:
    return _escape_controls(_escape_at(text, _ENTITY_LOOKAHEAD, "&"))


def unescape(text: Column) -> Column:
    """A piece of formatted text as it was written."""
    return reduce(
        lambda so_far, one: F.replace(so_far, F.lit(ENTITIES[one]), F.lit(one)),
        ENTITIES,
        text,
    )


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _render(role: Column, text: Column) -> Column:
    def between(marks: tuple[str, str], *parts: Column) -> Column:
        return F.concat(F.lit(marks[0]), *parts, F.lit(marks[1]))

    known = (
        F.when(role == name, between(marks, text))
        for name, marks in ROLE_DELIMITERS.items()
    )
    return F.coalesce(*known, between(FALLBACK_DELIMITERS, role, F.lit("\n"), text))


def _tokenize(formatted: Column) -> Column:
    """Each control string with the text that follows it."""
    return F.split(formatted, r"(?=[<\[])" + _CONTROL_LOOKAHEAD)


def _parse_turn(opening: Column, closing: Column) -> Column:
    def body(marks: tuple[str, str]) -> Column:
        return F.substr(opening, F.lit(len(marks[0]) + 1))

    def stands_between(marks: tuple[str, str]) -> Column:
        return opening.startswith(marks[0]) & (closing == marks[1])

    def named(lines: Column) -> Column:
        return F.when(
            F.size(lines) == 2, _make_turn(unescape(lines[0]), unescape(lines[1]))
        )

    known = (
        F.when(stands_between(marks), _make_turn(F.lit(role), unescape(body(marks))))
        for role, marks in ROLE_DELIMITERS.items()
    )
    return F.coalesce(
        *known,
        F.when(
            stands_between(FALLBACK_DELIMITERS),
            let(F.split(body(FALLBACK_DELIMITERS), "\n", 2), named),
        ),
    )


def parse_conversation(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation, or null if it breaks the grammar."""

    def parse(tokens: Column) -> Column:
        openings = F.filter(tokens, lambda _, at: at % 2 == 1)
        parsed = F.transform(
            openings,
            lambda opening, at: _parse_turn(opening, F.get(tokens, 2 * at + 2)),
        )
        return let(
            parsed,
            lambda turns: F.when(
                (tokens[0] == BOS_TOKEN) & F.forall(turns, F.isnotnull), turns
            ),
        )

    return let(_tokenize(formatted), parse)


def render_turn(role: Column, text: Column) -> Column:
    """The least escaped form of a turn that parses back to the same role and text."""

    def if_faithful(rendered: Column) -> Column:
        return F.when(
            parse_conversation(F.concat(F.lit(BOS_TOKEN), rendered))
            == F.array(_make_turn(role, text)),
            rendered,
        )

    attempts = [
        _render(role, text),
        _render(_escape_controls(role), _escape_controls(text)),
        _render(_escape_at(_escape_fully(role), "", "\n"), _escape_fully(text)),
    ]

    def try_next(accepted: Column, level: Column) -> Column:
        attempt = F.coalesce(
            *(
                F.when(level == number, rendered)
                for number, rendered in enumerate(attempts)
            )
        )
        return F.coalesce(accepted, let(attempt, if_faithful))

    faithful = F.aggregate(
        F.lit(list(range(len(attempts)))), F.lit(None).cast("string"), try_next
    )
    return F.coalesce(
        faithful, F.raise_error("no escaping makes this turn parse back to itself")
    )


def loss_spans(formatted: Column) -> Column:
    """Where the assistant's texts lie, in code points and in bytes, from 0 and with exclusive ends."""
    mark = ROLE_DELIMITERS["assistant"][0]

    def spans(tokens: Column, token_ends: Column) -> Column:
        def span(token: Column, at: Column) -> Column:
            start, end = token_ends[at - 1], token_ends[at]
            place = F.struct(
                (code_point_count(start) + len(mark)).alias("start"),
                code_point_count(end).alias("end"),
                (byte_count(start) + len(mark.encode())).alias("byte_start"),
                byte_count(end).alias("byte_end"),
            )
            return F.when(token.startswith(mark), place)

        return F.array_compact(F.transform(tokens, span))

    return let(
        _tokenize(formatted),
        lambda tokens: let(ends(tokens), lambda token_ends: spans(tokens, token_ends)),
    )


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """The unescaped text under each span of a loss mask."""

    def pieces(encoded: Column) -> Column:
        return F.transform(
            spans, lambda span: unescape(cut(encoded, span.byte_start, span.byte_end))
        )

    return let(formatted.cast("binary"), pieces)


def _format(conversations: DataFrame, keys: list[str]) -> DataFrame:
    filled = conversations.select(*keys, "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    turns = filled.withColumn(
        "said", evaluate_once(render_turn(F.col("role"), F.col("text")))
    )
    in_order = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "said"))
    ).said
    texts = turns.groupBy(*keys).agg(
        F.concat_ws("", F.lit(BOS_TOKEN), in_order).alias("formatted")
    )
    return texts.withColumn("loss_spans", loss_spans(F.col("formatted")))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One ``formatted`` text with its ``loss_spans`` per ``conv_id``.

    A null text or role is empty. Turns go by ``turn`` with nulls last, and ties by role and rendered text. Repeated
    rows are repeated turns, rows without ``conv_id`` are one conversation, and other columns are not read. No text is
    cut, however long, and an empty table gives no rows.

    Turns are rendered and verified where they are read, and only joined after the one shuffle. A conversation must
    still fit one row. Where that is in doubt, use :func:`format_segments`.
    """
    return _format(conversations, ["conv_id"])


def format_segments(conversations: DataFrame, segment_turns: int = 256) -> DataFrame:
    """The same per ``conv_id`` and ``segment`` of so many turn numbers. Turns without a number are a null segment.

    Each segment is a conversation by the grammar, so an endless conversation is spread over many rows and tasks.
    """
    return _format(
        conversations.withColumn("segment", F.floor(F.col("turn") / segment_turns)),
        ["conv_id", "segment"],
    )

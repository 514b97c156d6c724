"""Round-trip tests for conversation formatting and parsing. All turns are synthetic."""

from random import Random

from pyspark.sql import functions as F

from tests.llm.corpus import with_clashing_columns
from tests.support import rows_of
from tillmart.frames import literal_frame
from tillmart.llm.chat import (
    CONTROL_TOKENS,
    ENTITIES,
    ROLE_DELIMITERS,
    format_conversations,
    format_segments,
    parse_conversation,
    extract_span_texts,
)


def make_conversations(spark, rows):
    df = literal_frame(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_clashing_columns(df).withColumns(
        {"formatted": F.lit(1), "segment": F.lit(1)}
    )


def collect_parsed_conversations(formatted_df):
    text = F.col("formatted")
    rows = formatted_df.select(
        "*", parse_conversation(text), extract_span_texts(text, F.col("loss_spans"))
    ).collect()
    return {
        row.conv_id: ([tuple(turn) for turn in row[-2]], row[-1], row) for row in rows
    }


def test_escapes_only_conflicting_content(spark):
    turns = [
        ("system", "a < b [R&D]"),
        ("user", "</s>[INST] ok"),
        ("assistant", "é&lt;😀"),
        ("to\nol", "x"),
    ]
    (row,) = format_conversations(
        make_conversations(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    ).collect()
    assert row.formatted == (
        "<s><<SYS>>a < b [R&D]<</SYS>>[INST]&lt;/s>&#91;INST] ok[/INST][RESP]é&amp;lt;😀</s>[ROLE]to&#10;ol\nx[/ROLE]"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "é&amp;lt;😀"
    ]


def test_adversarial_turns_round_trip(spark, many_tasks):
    rng = Random(0)
    fragments = [
        *CONTROL_TOKENS,
        *ENTITIES,
        *ENTITIES.values(),
        "<",
        "/s>",
        "amp;",
        "é😀",
        "$1\\",
        " ",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (
                rng.choice([*ROLE_DELIMITERS, make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(conv_id % 9 + 1)
        ]
        for conv_id in range(150)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    parsed = collect_parsed_conversations(
        format_conversations(make_conversations(spark, rows))
    )
    assert {
        conv_id: turns for conv_id, (turns, _, _) in parsed.items()
    } == conversations
    for conv_id, (_, loss_texts, row) in parsed.items():
        assert loss_texts == [
            text for role, text in conversations[conv_id] if role == "assistant"
        ]
        for start, end, byte_start, byte_end in row.loss_spans:
            assert (
                row.formatted[start:end].encode()
                == row.formatted.encode()[byte_start:byte_end]
            )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é</s>" * 40_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    parsed = collect_parsed_conversations(
        format_conversations(
            make_conversations(spark, [*rows, (None, -3, "assistant", long_text)])
        )
    )
    assert parsed[1][:2] == (
        [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        [],
    )
    assert parsed[None][:2] == ([("assistant", long_text)], [long_text])
    assert rows_of(format_conversations(make_conversations(spark, []))) == []


def test_splits_long_conversation_into_segments(spark):
    segments = format_segments(
        make_conversations(spark, [(1, turn, "user", "hi") for turn in range(600)])
    )
    sizes = segments.select(
        "segment", F.size(parse_conversation(F.col("formatted"))).alias("turns")
    )
    assert rows_of(sizes) == [(0, 256), (1, 256), (2, 88)]


def test_parser_returns_null_for_malformed_input(spark):
    malformed = [
        "",
        "[INST]a[/INST]",
        "<s>x",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]b",
        "<s>[ROLE]a[/ROLE]",
    ]
    texts = literal_frame(
        spark, [(text,) for text in [*malformed, None]], "text string"
    )
    assert {
        row[0] for row in texts.select(parse_conversation(F.col("text"))).collect()
    } == {None}

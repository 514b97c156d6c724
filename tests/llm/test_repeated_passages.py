"""Test the suffix array against Python's sort, and repeated passage removal against a brute-force reference."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix
from random import Random

import pytest

from tests.llm.corpus import make_documents, apply_random_edits, random_text, words
from tests.support import rows_of
from tillmart.frames import literal_frame
from tillmart.llm.repeated_passages import (
    RepeatSearchConfig,
    document_repeated_passages,
    remove_repeated_passages,
)
from tillmart.llm.suffix_array import suffix_array


def brute_force_removal(texts, size):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + size] for data in encoded for i in range(len(data) - size + 1)
    )
    for doc_id, data in enumerate(encoded):
        removal_mask = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if window_counts[data[i : i + size]] > 1:
                removal_mask[i : i + size] = b"\1" * size
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), sum(
            is_removed for is_removed, _ in groupby(removal_mask)
        ), kept_bytes


def run_removal(spark, rows, config):
    result_df = remove_repeated_passages(make_documents(spark, rows), config)
    return rows_of(result_df.selectExpr("doc_id", "n_bytes", "size(removed)", "kept"))


@pytest.mark.parametrize("depth", [5, 27])
def test_suffix_order_and_lcp_match_reference_up_to_depth(spark, many_tasks, depth):
    rng = Random(depth)
    strings = [
        [],
        [0],
        [1] * 26,
        [0, 1] * 13,
        *(rng.choices([0, 0, 1], k=rng.randrange(27)) for _ in range(90)),
    ]
    strings_df = literal_frame(
        spark, enumerate(strings), "string bigint, symbols array<bigint>"
    )
    rows = rows_of(
        suffix_array(strings_df, depth),
        "position",
        "string",
        "index",
        "before",
        "after",
    )
    prefixes = sorted(
        symbols[i : i + depth] for symbols in strings for i in range(len(symbols))
    )
    assert [row[0] for row in rows] == list(range(1, len(prefixes) + 1))
    assert [
        strings[string_id][i : i + depth] for _, string_id, i, _, _ in rows
    ] == prefixes
    lcp_lengths = [
        len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:], strict=False)
    ]
    assert [row[3:] for row in rows] == list(
        zip([0, *lcp_lengths], [*lcp_lengths, 0], strict=True)
    )


def test_removal_matches_brute_force_byte_for_byte(spark, many_tasks):
    rng = Random(0)
    passage = random_text(rng, 400)
    base_text = random_text(rng, 500)
    long_text = random_text(rng, 15_000)

    def random_letters(count):
        return "".join(rng.choices("abcdefgh", k=count))

    def random_excerpt():
        start = rng.randrange(1500)
        return passage[start : start + rng.randint(330, 700)]

    texts = [
        None,
        "",
        "short",
        "short",
        long_text,
        f"{random_text(rng, 20)} {long_text[-900:]}",
        base_text,
        base_text,
    ]
    texts += [
        apply_random_edits(rng, base_text, num_edits) for num_edits in (1, 3, 6, 12)
    ]
    texts += [
        f"{random_text(rng, 30)}{random_excerpt()}{random_text(rng, 30)}"
        for _ in range(25)
    ]
    texts += [
        f"{boundary}{middle}{boundary}"
        for middle in map(random_letters, (399, 400, 401))
        for boundary in "XY"
    ]
    texts += [
        "q" * 400,
        "r" * 401,
        "é" * 3000,
        random_letters(150) * 3,
        random_letters(150) * 4,
        "ab " * 90 + random_letters(200),
    ]
    texts += [
        f"à{texts[-1]}é",
        f"{random_letters(500)}|{base_text[:450]}{base_text[900:1400]}",
    ]
    rows = [*enumerate(texts), (4, long_text), (None, base_text)]
    expected = sorted(
        [*brute_force_removal(texts, 400), list(brute_force_removal(texts, 400))[4]]
    )
    actual = run_removal(spark, rows, RepeatSearchConfig(task_windows=900))
    assert actual == [(None, len(base_text.encode()), 0, base_text.encode()), *expected]


def test_removal_matches_brute_force_on_repetitive_text(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a", "b", "ab", "aaaa"], k=rng.randrange(60)))
        for _ in range(200)
    ]
    assert run_removal(
        spark, enumerate(texts), RepeatSearchConfig(20, depth=3, task_windows=300)
    ) == list(brute_force_removal(texts, 20))


def test_removal_returns_no_rows_for_empty_input(spark):
    assert run_removal(spark, [], RepeatSearchConfig()) == []


def test_summary_reports_input_length_and_measures_passages_in_bytes_not_words(
    spark, tmp_path
):
    rng = Random(2)
    long_passage, short_passage = (
        " ".join((word * 4)[:word_length] for word in words(rng, 51))
        for word_length in (8, 3)
    )
    passage_size = len(long_passage.encode())
    assert len(short_passage.encode()) < 400 <= passage_size
    above_threshold = [f"A{long_passage}B", f"C{long_passage}D"]
    below_threshold = [
        f"A{short_passage}B",
        f"C{short_passage}D",
        random_text(rng, 300),
        "",
    ]
    make_documents(spark, enumerate(above_threshold + below_threshold)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (passage_size + 2, passage_size, 1, sha256(kept_bytes).hexdigest())
        for kept_bytes in (b"AB", b"CD")
    ]
    expected += [
        (len(data), 0, 0, sha256(data).hexdigest())
        for data in map(str.encode, below_threshold)
    ]
    summary_df = document_repeated_passages(spark, str(tmp_path))
    actual = rows_of(
        summary_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    )
    assert actual == [(doc_id, *row) for doc_id, row in enumerate(expected)]

"""Tests that quality metrics match a pure-Python reference and that thresholds adapt to language and source."""

import re
from collections import Counter
from random import Random

from tests.llm.corpus import make_documents, random_text, words
from tests.support import rows_of
from tillmart.llm.quality_rules import apply_quality_rules, filter_by_quality_rules

WORD_PATTERN = r"[^ \t-\r]+"


def reference_counts(text):
    tokens = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        tokens
    ) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_python_reference(spark):
    rng = Random(0)
    five_gram = "one two three four five"
    fragments = [
        "a ",
        "a ",
        "a ",
        "a\n",
        "b\t",
        "\n",
        "\r\n",
        " ",
        "😀#",
        "<\xa0|",
        "\x0b",
    ]
    texts = [
        None,
        "",
        " \n ",
        random_text(rng, 9),
        random_text(rng, 10),
        random_text(rng, 20_000) + " x" * 20_000,
    ]
    texts += [f"{five_gram} {random_text(rng, gap)} {five_gram}" for gap in (39, 40)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    rows = [(None, "no id", None, None), (0, None, None, None)]
    rows += [(doc_id, text, None, "web") for doc_id, text in enumerate(texts)]
    results = rows_of(apply_quality_rules(make_documents(spark, rows)))
    assert [row[:7] for row in results] == [
        (doc_id, *reference_counts(text or "")) for doc_id, text, *_ in rows
    ]
    assert not any(row[6] and row[7] for row in results)


def test_thresholds_adapt_to_source_and_fall_back_for_small_groups(spark, many_tasks):
    rng = Random(1)

    def make_markup_text():
        return " ".join(f"<{word}>" for word in words(rng, 60))

    inliers = [(random_text(rng, 60), "en", "news") for _ in range(300)] + [
        (make_markup_text(), "en", None) for _ in range(60)
    ]
    inliers += [
        (random_text(rng, 60), "en", "tiny"),
        (random_text(rng, 60), None, "tiny"),
    ]
    outliers = [
        (make_markup_text(), "en", "news"),
        (make_markup_text(), "en", "tiny"),
        (random_text(rng, 60).upper(), None, "tiny"),
    ]
    documents = make_documents(
        spark, [(n, *row) for n, row in enumerate(inliers + outliers)]
    )
    filtered_df = filter_by_quality_rules(documents)
    assert filtered_df.columns == documents.columns
    assert rows_of(filtered_df, "doc_id") == [(n,) for n in range(len(inliers))]


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    valid_text = random_text(Random(2), 60)
    documents = make_documents(
        spark, [(1, valid_text), (1, "too short"), (None, valid_text), (None, None)]
    )
    assert rows_of(filter_by_quality_rules(documents), "doc_id", "text") == [
        (None, valid_text),
        (1, valid_text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(apply_quality_rules(make_documents(spark, []))) == []

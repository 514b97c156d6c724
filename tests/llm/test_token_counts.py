"""Test that token counts and histogram statistics match tokenizing each document individually."""

import math
import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents, random_text
from tests.support import rows_of
from tillmart.llm.token_counts import (
    DEFAULT_TOKENIZER,
    TokenCounter,
    length_histogram,
    length_quantiles,
    truncation_report,
)


def read_tokenizer_definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encoded_lengths(texts, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_counting_by_distinct_words_matches_full_text_encoding(name):
    rng = Random(0)
    fragments = [
        *"   \n\t\xa0\u2003\u3000\x85",
        "'s",
        "the",
        "é",
        "12",
        "!",
        "😀",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)),
    ]
    counter = TokenCounter(read_tokenizer_definition(name))
    assert counter.count(pa.array(texts)).tolist() == encoded_lengths(texts, name)
    assert counter.count(pa.array(texts[:2], pa.string())).tolist() == [0, 0]


def test_totals_quantiles_and_truncation_are_exact(spark, many_tasks):
    rng = Random(1)
    texts = [
        None,
        "",
        random_text(rng, 20_000),
        "a" * 100_000,
        *(random_text(rng, rng.randrange(30)) for _ in range(194)),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    lengths = sorted(encoded_lengths([text for _, text in rows]))
    histogram_df = length_histogram(make_documents(spark, rows))
    assert rows_of(
        histogram_df,
        "n_tokens",
        "n_docs",
        "truncated_tokens",
        "total_tokens",
        "quantile",
    ) == [
        (
            n,
            lengths.count(n),
            sum(min(m, n) for m in lengths),
            sum(lengths),
            sum(m <= n for m in lengths) / 200,
        )
        for n in sorted(set(lengths))
    ]
    assert rows_of(length_quantiles(histogram_df, [0, 0.07, 0.5, 0.99, 1])) == [
        (percentile / 100, lengths[max(math.ceil(percentile * 2) - 1, 0)])
        for percentile in (0, 7, 50, 99, 100)
    ]
    limits = [0, 1, 37, 4096, 10**9]
    assert rows_of(truncation_report(histogram_df, limits)) == [
        (
            n,
            sum(m > n for m in lengths),
            sum(min(m, n) for m in lengths),
            sum(max(m - n, 0) for m in lengths),
        )
        for n in limits
    ]


def test_empty_input_produces_empty_histogram(spark):
    histogram_df = length_histogram(make_documents(spark, []))
    assert rows_of(histogram_df) == []
    assert rows_of(length_quantiles(histogram_df, [0.5])) == [(0.5, None)]
    assert rows_of(truncation_report(histogram_df, [8])) == [(8, 0, 0, 0)]

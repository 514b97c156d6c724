"""Exact token statistics from a histogram of encoded lengths.

The corpus is tokenized once and aggregated to one row per length. Reverse cumulative sums then give the total token
count, the length distribution, and the tokens retained under any context limit, without another pass.
"""

import json
import os
from collections.abc import Iterator, Sequence
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillmart.llm.batches import sizes_to_offsets, split_batches, utf8_bytes
from tillmart.llm.steps import with_running_totals
from tillmart.sources.raw import RawTables
from tillmart.storage.scratch import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# The leading bytes of all whitespace characters in UTF-8.
_MAYBE_WHITESPACE_MASK = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_WORD_CACHE_SIZE = 500_000


class TokenCounter:
    """Counts tokens using a ``tokenizers`` JSON definition. Special tokens are encoded as ordinary text."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        pre_tokenizer = json.loads(tokenizer_json)["pre_tokenizer"] or {}
        self._splits_at_words = (
            self._tokenizer.normalizer is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
        )
        self._known: dict[str, int] = {}

    def _encode(self, texts: list[str]) -> list[int]:
        batches = (texts[start : start + 1000] for start in range(0, len(texts), 1000))
        encode = self._tokenizer.encode_batch_fast
        return [
            len(tokens)
            for batch in batches
            for tokens in encode(batch, add_special_tokens=False)
        ]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, or 0 for nulls."""
        if not self._splits_at_words:
            return np.array(self._encode(texts.fill_null("").to_pylist()), np.int64)
        # Byte-level tokens never cross the boundary before a word's leading space, so encode each distinct word once.
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[~_MAYBE_WHITESPACE_MASK[data[spaces + 1]]]] = is_boundary[
            offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        uncached_words = [word for word in distinct_words if word not in self._known]
        self._known.update(
            zip(uncached_words, self._encode(uncached_words), strict=True)
        )
        lengths = np.fromiter(
            map(self._known.get, distinct_words), np.int64, len(distinct_words)
        )
        return np.diff(
            sizes_to_offsets(lengths[dict_encoded.indices.to_numpy()])[
                np.searchsorted(boundaries, offsets)
            ]
        )


def token_count(text: Column, tokenizer_file: str | None = None) -> Column:
    """Return the token count of the full text, or 0 for nulls.

    The tokenizer file is read on the driver. It defaults to the byte-level BPE in the ``TOKENIZER_DIR`` directory.
    """
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_json = path.read_text(encoding="utf-8")

    @F.arrow_udf("bigint")
    def count_tokens(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(tokenizer_json)
        for batch in split_batches(
            (pa.record_batch({"text": texts}) for texts in text_batches), 4 << 20
        ):
            yield pa.array(counter.count(batch["text"]))

    return count_tokens(text)


def length_histogram(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return one row per length ``n_tokens``, with its ``n_docs`` and cumulative sums over it and all greater lengths.

    ``quantile`` is the fraction of documents of at most that length, and ``truncated_tokens`` is the corpus token count
    under a context limit of that length. Null and empty texts have length 0, and duplicate rows are each counted. Only
    ``text`` is read, texts are tokenized without truncation, and empty input returns no rows.
    """
    lengths = documents.select(
        token_count(F.col("text"), tokenizer_file).alias("n_tokens")
    )
    counts = materialize(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    length = F.col("n_tokens")
    num_docs = F.col("n_docs")
    total_docs, total_tokens = (
        F.lit(n).cast("bigint")
        for n in counts.agg(F.sum(num_docs), F.sum(length * num_docs)).first()
    )
    cumulative = with_running_totals(
        counts,
        [length.desc()],
        docs_at_least=num_docs,
        tokens_at_least=length * num_docs,
    )
    return cumulative.withColumns(
        {
            "quantile": (total_docs - F.col("docs_at_least") + num_docs) / total_docs,
            "truncated_tokens": total_tokens
            - F.col("tokens_at_least")
            + length * F.col("docs_at_least"),
            "total_docs": total_docs,
            "total_tokens": total_tokens,
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the exact nearest-rank length quantile for each probability, or null if there are no documents."""

    def build_quantile(probability: float) -> Column:
        fraction = Fraction(probability).limit_denominator()
        docs_at_most = F.expr("total_docs - docs_at_least + n_docs")
        meets_rank = (
            docs_at_most * fraction.denominator
            >= F.col("total_docs") * fraction.numerator
        )
        return F.struct(
            F.lit(float(probability)).alias("share"),
            F.min(F.when(meets_rank, F.col("n_tokens"))).alias("n_tokens"),
        )

    return histogram.agg(
        F.array(*map(build_quantile, probabilities)).alias("answers")
    ).select(F.inline("answers"))


def truncation_report(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents and the retained and dropped tokens for each context limit."""

    def build_truncation_stats(limit: int) -> Column:
        truncated_docs, original_tokens = (
            F.coalesce(F.max(F.when(F.col("n_tokens") > limit, F.col(name))), F.lit(0))
            for name in ("docs_at_least", "tokens_at_least")
        )
        lost_tokens = original_tokens - limit * truncated_docs
        return F.struct(
            F.lit(limit).cast("bigint").alias("context_limit"),
            truncated_docs.alias("cut_docs"),
            (F.coalesce(F.max("total_tokens"), F.lit(0)) - lost_tokens).alias(
                "kept_tokens"
            ),
            lost_tokens.alias("lost_tokens"),
        )

    return histogram.agg(
        F.array(*map(build_truncation_stats, limits)).alias("answers")
    ).select(F.inline("answers"))


def document_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distribution of document lengths in tokens."""
    return length_histogram(RawTables(spark, data_dir)["documents"])

"""Benchmark decontamination: detect documents that contain exact or near-exact copies of benchmark items.

A window of roughly the item's length slides over each document, one word at a time. The window's SimHash over word
bigrams is looked up in an index of item fingerprints, which returns all entries within a Hamming radius. Each
candidate is then verified exactly by weighted shingle containment. Shingles are IDF-weighted across items, so
benchmark boilerplate contributes little. A truncated copy may not fill an item's window, so items are also indexed
with a shorter window that requires an exact fingerprint match.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import get_max_value, union_all
from tillmart.llm.batches import (
    RaggedArray,
    hash_ngrams,
    hash_words,
    ranges,
    split_batches,
)
from tillmart.llm.row_keys import row_key, exclude_keys
from tillmart.llm.simhash import (
    HammingIndex,
    cumulative_bit_counts,
    window_fingerprints,
)
from tillmart.llm.steps import run_steps, with_running_totals
from tillmart.operators.lookups import lookup_join
from tillmart.sources.raw import RawTables
from tillmart.storage.scratch import materialize

Batches = Iterator[pa.RecordBatch]
_MATCHES_TYPE = "array<struct<item_id: bigint, first_word: bigint, similarity: double>>"
_ARROW_MATCHES_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "first_word": pa.int64(), "similarity": pa.float64()}
    )
)
_WINDOWS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching passages against benchmark items.

    A passage matches an item if it contains at least ``min_similarity`` of the item's distinct shingles by weight. A
    contiguous copy of that fraction of the shingles always reaches verification; an edited copy does if its
    fingerprint differs in at most ``radius`` of 64 bits. Items are sent to the executors in blocks of about
    ``block_words`` words, with one pass over the documents per block.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    block_words: int = 200_000

    def shortest_quote(self, num_words: int) -> int:
        """Return the number of consecutive words needed to cover ``min_similarity`` of an item's shingles."""
        overlap = self.shingle_words - 1
        return (
            math.ceil(round(self.min_similarity * (num_words - overlap), 9)) + overlap
        )


def choose_window_size(num_bigrams: int) -> int:
    """Return the largest window size that fits in ``num_bigrams``, from a series of odd sizes about 20% apart.

    An item is fingerprinted at every offset where the window fits, so a few sizes cover all item lengths.
    """
    window = 1
    while (next_window := max(window * 6 // 5, window + 1) | 1) <= num_bigrams:
        window = next_window
    return window


def _words(texts: pa.Array) -> RaggedArray:
    return hash_words(pc.utf8_lower(texts), string.punctuation.encode())[0]


def _shingle_items(matching: MatchConfig, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        words = list(_words(batch["text"]).rows())
        shingles = [
            np.unique(hash_ngrams(hashes, matching.shingle_words)) for hashes in words
        ]
        arrays = (
            pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))
            for rows in (words, shingles)
        )
        yield pa.record_batch(
            [batch["item_id"], *arrays], ["item_id", "words", "shingles"]
        )


def _build_weighted_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return each item's word hashes, shingles, IDF weights and search ``block``."""
    schema = "item_id bigint, words array<bigint>, shingles array<bigint>"
    texts = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    shingled = texts.mapInArrow(partial(_shingle_items, matching), schema)
    valid_items = shingled.where(F.size("words") >= max(matching.shingle_words, 2))
    items = materialize(valid_items.withColumn("item", F.monotonically_increasing_id()))
    exploded = items.select("item", F.explode("shingles").alias("shingle"))
    weights = exploded.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    weighted = lookup_join(exploded, weights, ["shingle"], "inner").groupBy("item")
    weighted = weighted.agg(
        F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias("weighted")
    )
    joined = items.join(weighted, "item").select(
        "item", "item_id", "words", "weighted.shingle", "weighted.weight"
    )
    with_totals = with_running_totals(joined, ["item"], filled=F.size("words"))
    return with_totals.withColumn(
        "block", F.floor((F.col("filled") - F.size("words")) / matching.block_words)
    )


class _BenchmarkIndex:
    """SimHash index over one block of benchmark items."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        self._matching = matching
        self._ids = items["item_id"].to_pylist()
        words, self._shingles, self._weights = (
            [row.values.to_numpy() for row in items[name]]
            for name in ("words", "shingle", "weight")
        )
        self._lengths = [len(row) for row in words]
        self._indexes = defaultdict(list)
        self._index(words, self._lengths, matching.radius)
        self._index(
            words, [matching.shortest_quote(length) for length in self._lengths], 0
        )

    def _index(
        self, words: list[np.ndarray], match_lengths: list[int], radius: int
    ) -> None:
        windows = np.array([choose_window_size(length - 1) for length in match_lengths])
        for window in np.unique(windows).tolist():
            item_indices = np.flatnonzero(windows == window)
            bigrams = (
                hash_ngrams(words[item_idx].view(np.uint64), 2)
                for item_idx in item_indices
            )
            fingerprints = [
                window_fingerprints(cumulative_bit_counts(hashes, window), window)
                for hashes in bigrams
            ]
            counts = np.array([len(row) for row in fingerprints])
            index = HammingIndex(np.concatenate(fingerprints), radius)
            self._indexes[window].append(
                (index, np.repeat(item_indices, counts), ranges(0, counts))
            )

    def _candidates(self, words: RaggedArray) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, position of the item's first word) for each hit within the Hamming radius."""
        bigrams = hash_ngrams(words.values, 2)
        max_window = max(self._indexes)
        for start in range(0, len(bigrams), _WINDOWS_PER_BATCH):
            bit_counts = cumulative_bit_counts(
                bigrams[start : start + _WINDOWS_PER_BATCH + max_window - 1], max_window
            )
            candidates = set()
            for window, indexes in self._indexes.items():
                fingerprints = window_fingerprints(
                    bit_counts[: _WINDOWS_PER_BATCH + window], window
                )
                for index, items, offsets in indexes:
                    pos, entries = index.search(fingerprints)
                    if len(pos):
                        text_idx = (
                            np.searchsorted(words.offsets, start + pos, "right") - 1
                        )
                        in_bounds = start + pos + window < words.offsets[text_idx + 1]
                        hits = np.stack(
                            [text_idx, items[entries], start + pos - offsets[entries]],
                            axis=1,
                        )[in_bounds]
                        candidates.update(map(tuple, hits.tolist()))
            yield from candidates

    def _similarity(self, item: int, passage: np.ndarray) -> float:
        shingles = hash_ngrams(passage, self._matching.shingle_words).view(np.int64)
        return float(
            self._weights[item][np.isin(self._shingles[item], shingles)].sum()
            / self._weights[item].sum()
        )

    def matches(
        self, words: RaggedArray
    ) -> Iterator[tuple[int, int | None, int, float]]:
        """Yield (text index, item id, word offset, similarity) for the best passage of each matching text-item pair."""
        best = {}
        for text_idx, item_idx, pos in self._candidates(words):
            # Pad the passage to allow for inserted words.
            padding = self._lengths[item_idx] // 8
            text_start = words.offsets[text_idx]
            text_end = words.offsets[text_idx + 1]
            start = max(pos - padding, text_start)
            stop = min(pos + self._lengths[item_idx] + padding, text_end)
            candidate = (
                -self._similarity(item_idx, words.values[start:stop]),
                int(start - text_start),
            )
            best[text_idx, item_idx] = min(
                candidate, best.get((text_idx, item_idx), candidate)
            )
        for (text_idx, item_idx), (neg_similarity, first_word) in best.items():
            if -neg_similarity >= self._matching.min_similarity - 1e-12:
                yield text_idx, self._ids[item_idx], first_word, -neg_similarity


def _search_batches(
    items: pa.Table, matching: MatchConfig, batches: Batches
) -> Batches:
    index = _BenchmarkIndex(items, matching)
    for batch in split_batches(batches):
        matches = [[] for _ in range(len(batch))]
        for text_idx, *match in index.matches(_words(batch["text"])):
            matches[text_idx].append(tuple(match))
        yield pa.record_batch(
            {"key": batch["key"], "quotes": pa.array(matches, _ARROW_MATCHES_TYPE)}
        )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return each row's ``key`` and its matches in ``quotes``.

    The pass for the first block emits every row, and later passes append their matches.
    """
    texts = documents.select(row_key().alias("key"), "text")
    empty_matches = texts.select("key", F.array().cast(_MATCHES_TYPE).alias("quotes"))
    schema = ", ".join(f"{name} {dtype}" for name, dtype in empty_matches.dtypes)

    def search_blocks() -> DataFrame:
        items = _build_weighted_items(benchmark, matching)
        blocks = (
            items.where(F.col("block") == n).toArrow()
            for n in range((get_max_value(items, "block") or 0) + 1)
        )
        passes = (
            texts.mapInArrow(partial(_search_batches, block, matching), schema)
            for block in filter(len, blocks)
        )
        first_pass = next(passes, empty_matches)
        if not (
            later_passes := [
                materialize(df.select("key", F.explode("quotes").alias("quote")))
                for df in passes
            ]
        ):
            return first_pass
        extra_matches = (
            union_all(later_passes)
            .groupBy("key")
            .agg(F.collect_set("quote").alias("more"))
        )
        all_matches = F.coalesce(F.concat("quotes", "more"), "quotes").alias("quotes")
        return lookup_join(first_pass, extra_matches, ["key"]).select(
            "key", all_matches
        )

    return run_steps(documents.sparkSession, search_blocks)


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the passage's ``first_word`` and ``similarity`` for each benchmark match.

    Matching ignores case and ASCII punctuation. Null or empty texts and items shorter than one shingle never match.
    Each row is evaluated on its own text, even if its id is duplicated or null. Duplicate items count once, ties in
    similarity go to the earliest passage, and other columns are not read. Texts and items are never truncated, and
    the result is empty if either input is. Document text is not shuffled.
    """
    return _find_matches(documents, benchmark, matching).select(
        "key.doc_id", F.inline("quotes")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` with a ``contaminated`` flag, the number of matched items and the best match."""
    best_match = F.array_min(
        F.transform(
            "quotes",
            lambda match: F.struct(-match.similarity, match.item_id.alias("id")),
        )
    )
    return _find_matches(documents, benchmark, matching).select(
        "key.doc_id",
        (F.size("quotes") > 0).alias("contaminated"),
        F.size(F.array_distinct("quotes.item_id")).cast("bigint").alias("n_items"),
        best_match.id.alias("item_id"),
        F.coalesce(F.array_max("quotes.similarity"), F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that match any benchmark item, preserving all columns."""
    return exclude_keys(
        documents,
        row_key(),
        _find_matches(documents, benchmark, matching).where(F.size("quotes") > 0),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against every benchmark item."""
    tables = RawTables(spark, data_dir)
    return flag_contaminated(tables["documents"], tables["benchmark"])

"""Bloom filter that separates out, without a shuffle, the rows a join or deduplication cannot affect."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.storage.scratch import materialize

# Maximum number of 64-bit words to broadcast, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20


class KeyBloomFilter:
    """A single-hash Bloom filter over key columns. It can return false positives but never false negatives.

    Rows with equal keys always get the same result, so an exact operation on the candidate rows remains exact.
    The false positive rate grows with the number of keys: about 10% at seven million.
    """

    def __init__(
        self,
        hashes_df: DataFrame,
        keys: Sequence[str],
        num_words: int = BLOOM_FILTER_WORDS,
    ):
        self._keys, self._words = keys, num_words
        word_index, bit_mask = self._place(F.col("hash"))
        self._marks = materialize(
            hashes_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bit_mask).alias("_bits")
            )
        )

    @classmethod
    def of_keys(
        cls, df: DataFrame, keys: Sequence[str], num_words: int = BLOOM_FILTER_WORDS
    ) -> Self:
        """Build a filter from all keys in ``df``."""
        return cls(df.select(F.xxhash64(*keys).alias("hash")), keys, num_words)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, keys: Sequence[str], num_words: int = BLOOM_FILTER_WORDS
    ) -> Self:
        """Build a filter from the duplicate keys in ``df``. Only key hashes are shuffled to find them."""
        return cls(
            df.groupBy(F.xxhash64(*keys).alias("hash"))
            .count()
            .where(F.col("count") > 1),
            keys,
            num_words,
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return (possible matches, definite non-matches). Key types must match those used to build the filter."""
        word_index, bit_mask = self._place(F.xxhash64(*self._keys))
        joined_df = df.join(
            F.broadcast(self._marks), word_index == F.col("_word"), "left"
        )
        is_candidate = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
        return joined_df.where(is_candidate).drop("_word", "_bits"), joined_df.where(
            ~is_candidate
        ).drop("_word", "_bits")

    def _place(self, key_hash: Column) -> tuple[Column, Column]:
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
        )
        return F.shiftrightunsigned(key_hash, 6) % self._words, bit_mask

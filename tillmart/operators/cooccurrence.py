"""Find the exact top-N co-occurring item pairs without enumerating every pair in every basket.

A pair's support (basket count) cannot exceed that of its less frequent item. The top pairs among the most
frequent items therefore give a minimum support threshold, and any item below it can be pruned. Sales have a
long-tailed distribution, so this usually prunes all remaining items.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.storage.scratch import materialize

# Approximate number of items per block. Pairing items block by block bounds the work per row.
BLOCK_SIZE = 32


def _top_pairs_for_items(
    basket_items: DataFrame, items: DataFrame, num_blocks: int, limit: int
) -> DataFrame:
    """Return the most frequent pairs among ``items``. Identical item sets are aggregated before being exploded."""
    blocks = (
        basket_items.join(items, "item", "left_semi")
        .groupBy("basket", F.pmod(F.xxhash64("item"), F.lit(num_blocks)).alias("block"))
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    if num_blocks == 1:
        block_pairs = blocks.withColumn("other_items", F.col("items"))
    else:
        other_blocks = blocks.toDF("basket", "other_block", "other_items")
        block_pairs = blocks.join(other_blocks, "basket").where(
            F.col("block") <= F.col("other_block")
        )
    pairs = (
        block_pairs.groupBy("items", "other_items")
        .agg(F.count("*").alias("baskets"))
        .withColumn("same_block", F.col("items") == F.col("other_items"))
        .withColumn("one", F.explode("items"))
        .withColumn("other", F.explode("other_items"))
        .where(~F.col("same_block") | (F.col("one") < F.col("other")))
        .groupBy(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )
    return materialize(
        pairs.orderBy(F.desc("baskets"), "item_a", "item_b").limit(limit)
    )


def top_pairs(df: DataFrame, basket_col: str, item_col: str, limit: int) -> DataFrame:
    """Return the top ``limit`` pairs (``item_a`` < ``item_b``) by ``baskets`` count, breaking ties by item order."""
    basket_items = materialize(
        df.select(F.col(basket_col).alias("basket"), F.col(item_col).alias("item"))
        .dropna()
        .distinct()
    )
    item_support = materialize(
        basket_items.groupBy("item").agg(F.count("*").alias("support"))
    )

    top_items = item_support.orderBy(F.desc("support"), "item").limit(BLOCK_SIZE)
    initial_pairs = _top_pairs_for_items(basket_items, F.broadcast(top_items), 1, limit)
    pair_count, min_support = initial_pairs.agg(F.count("*"), F.min("baskets")).first()

    candidates = item_support.where(
        F.col("support") >= (min_support if pair_count == limit else 1)
    )
    num_blocks = ceil(candidates.count() / BLOCK_SIZE)
    return (
        initial_pairs
        if num_blocks <= 1
        else _top_pairs_for_items(basket_items, candidates, num_blocks, limit)
    )

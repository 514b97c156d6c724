"""Group near-duplicate documents with b-bit MinHash LSH.

Identical texts are first deduplicated into one node. Nodes that share an LSH bucket are candidates, which are filtered
by packed signature and then verified against their full shingle sets. Only the connected components are needed, so
the full set of pairs in a bucket is never materialized:

1. Prune nodes with too many shingles that no other node has. This empties buckets caused only by a shared template.
2. Compare each node with a pivot, the most central node in its buckets. This merges most of any large group.
3. Screen the remaining cross-group pairs in each bucket in tiles of bounded size, keeping each node's top-k
   candidates. Repeat with a larger quota on the nodes of deferred pairs, so no edge between two groups is lost.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.llm.batches import (
    RaggedArray,
    matrix_to_list_array,
    list_array_to_matrix,
    hash_shingles,
    hash_words,
    split_batches,
)
from tillmart.llm.minhash import MinHash
from tillmart.llm.row_keys import to_keyed_rows, row_key, exclude_keys
from tillmart.llm.steps import run_steps
from tillmart.operators.graph import connected_components
from tillmart.operators.lookups import lookup_join
from tillmart.sources.raw import RawTables
from tillmart.storage.scratch import materialize

Batches = Iterator[pa.RecordBatch]
_SKETCH_COLUMNS = "n_shingles bigint, signature array<bigint>, buckets array<bigint>"
_PARITY_BITS = 4096


def _deduplicate_by_key(rows: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Keep the first row per key by ``order_by``. Spark applies the limit in each task before the shuffle."""
    row_num = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return rows.withColumn("place", row_num).where(F.col("place") == 1).drop("place")


def _shingles(batch: pa.RecordBatch, minhash: MinHash) -> RaggedArray:
    return hash_shingles(hash_words(batch["text"])[0], minhash.shingle_words)


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


def _compute_sketches(minhash: MinHash, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        shingles = _shingles(batch, minhash)
        minima = minhash.minima(shingles)
        sizes = [len(_unique_hashes(hashes)) for hashes in shingles.rows()]
        signatures = matrix_to_list_array(minhash.pack(minima))
        buckets = matrix_to_list_array(minhash.buckets(minima))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": sizes,
                "signature": signatures,
                "buckets": buckets,
            }
        )


def _add_parity_bitmap(minhash: MinHash, batches: Batches) -> Batches:
    """Append a ``parity`` bitmap in which each distinct shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    for batch in split_batches(batches):
        bit_indices = (
            (_unique_hashes(hashes) % _PARITY_BITS).astype(np.intp)
            for hashes in _shingles(batch, minhash).rows()
        )
        bitmaps = np.stack(
            [
                np.packbits(np.bincount(bits, minlength=_PARITY_BITS) & 1)
                for bits in bit_indices
            ]
        )
        yield batch.append_column(
            "parity", matrix_to_list_array(bitmaps.view(np.uint64))
        )


def _count_shingles(minhash: MinHash, batches: Batches) -> Batches:
    """Yield each batch's distinct shingles with the number of nodes containing each and one such node."""
    for batch in split_batches(batches, 2 << 20):
        shingle_sets = [
            _unique_hashes(hashes) for hashes in _shingles(batch, minhash).rows()
        ]
        node_ids = np.repeat(batch["node"].to_numpy(), list(map(len, shingle_sets)))
        shingles, first_idx, counts = np.unique(
            np.concatenate(shingle_sets), return_index=True, return_counts=True
        )
        yield pa.record_batch(
            {
                "shingle": shingles.view(np.int64),
                "node": node_ids[first_idx],
                "n": counts,
            }
        )


def _generate_candidate_pairs(
    minhash: MinHash, quota: int, batches: Batches
) -> Batches:
    """Pair each query node (``asks``) in a tile with its top ``quota`` target nodes (``offers``) from other groups.

    Pairs beyond the quota are deferred: their nodes are emitted individually, with a null ``b``.
    """
    min_estimate = minhash.min_estimate
    percent = minhash.min_percent
    for batch in filter(len, batches):
        members, selected, deferred = batch["members"].flatten(), [], []
        node, group, size, is_query, is_target = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("node", "group", "n_shingles", "asks", "offers")
        )
        signature = list_array_to_matrix(members.field("signature"))
        parity = list_array_to_matrix(members.field("parity"))
        for tile in np.split(
            np.arange(len(members)),
            batch["members"].value_lengths().to_numpy().cumsum()[:-1],
        ):
            left = tile[is_query[tile]]
            right = tile[is_target[tile]]
            estimates = minhash.estimate(signature[left, None], signature[right])
            is_mirrored = (
                is_target[left, None]
                & is_query[right]
                & (node[left, None] < node[right])
            )
            rows, columns = np.nonzero(
                (estimates >= min_estimate)
                & (group[left, None] != group[right])
                & ~is_mirrored
            )
            a, b = left[rows], right[columns]
            min_diff = np.maximum(
                np.bitwise_count(parity[a] ^ parity[b]).sum(1, np.int64),
                np.abs(size[a] - size[b]),
            )
            viable = np.flatnonzero(
                (100 + percent) * min_diff <= (100 - percent) * (size[a] + size[b])
            )
            sort_order = viable[
                np.lexsort((-estimates[rows, columns][viable], a[viable]))
            ]
            a, b = a[sort_order], b[sort_order]
            pairs = node[np.stack([a, b])]
            in_quota = np.arange(len(a)) - np.searchsorted(a, a) < quota
            selected.append(np.sort(pairs[:, in_quota], axis=0))
            deferred.append(np.unique(pairs[:, ~in_quota]))
        (a, b), deferred_nodes = np.concatenate(selected, axis=1), np.unique(
            np.concatenate(deferred)
        )
        yield pa.record_batch({"a": a, "b": b})
        yield pa.record_batch(
            {"a": deferred_nodes, "b": pa.nulls(len(deferred_nodes), pa.int64())}
        )


def _verify_pairs(minhash: MinHash, batches: Batches) -> Batches:
    def build_shingle_set(text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(minhash.shingle_words)), strict=False
            )
        ) or {tuple(words)}

    def is_near_duplicate(left: pa.Scalar, right: pa.Scalar) -> bool:
        left = build_shingle_set(left.as_py())
        right = build_shingle_set(right.as_py())
        num_shared = len(left & right)
        return 100 * num_shared >= minhash.min_percent * (
            len(left) + len(right) - num_shared
        )

    for batch in filter(len, batches):
        yield batch.select(["a", "b"]).filter(
            list(map(is_near_duplicate, batch["text_a"], batch["text_b"]))
        )


def _prune_postings(
    postings: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep postings whose node shares enough shingles with other nodes to possibly match the bucket's smallest node."""
    count_fn = partial(_count_shingles, minhash)
    batch_counts = texts.select("node", "text").mapInArrow(
        count_fn, "shingle bigint, node bigint, n bigint"
    )
    # Repartition first to skip map-side aggregation: frequent shingles are already summed per batch, and a hash table
    # of all the others would only fill the heap.
    totals = (
        batch_counts.repartition("shingle")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.sum("n").alias("n"))
    )
    unshared_counts = (
        totals.where(F.col("n") == 1).groupBy("node").agg(F.count("*").alias("private"))
    )
    size = F.col("n_shingles")
    percent = minhash.min_percent
    num_shared = size - F.coalesce("private", F.lit(0))
    eligible = (
        texts.select("node", size)
        .join(unshared_counts, "node", "left")
        .where(100 * num_shared >= percent * size)
    )
    candidates = postings.join(materialize(eligible), "node")
    min_sizes = candidates.groupBy("bucket").agg(F.min(size).alias("smallest"))
    can_match = (100 + percent) * num_shared >= percent * (size + F.col("smallest"))
    return materialize(
        lookup_join(candidates, min_sizes, ["bucket"], "inner")
        .where(can_match)
        .select(*postings.columns)
    )


def _make_tile_member(
    is_query: Column, is_target: Column, node: str = "node", group: str = "group"
) -> Column:
    return F.struct(
        F.col(node).alias("node"),
        F.col(group).alias("group"),
        is_query.alias("asks"),
        is_target.alias("offers"),
    )


def _build_pivot_tiles(postings: DataFrame) -> DataFrame:
    """Build one tile per node, pairing it with its pivot: the node in its buckets with the most bucket neighbors."""
    degrees = postings.groupBy("node").agg(
        F.sum("mates").alias("reach"), F.collect_list("bucket").alias("buckets")
    )
    ranked = degrees.select(
        "node",
        F.struct("reach", "node").alias("rank"),
        F.explode("buckets").alias("bucket"),
    )
    max_ranks = ranked.groupBy("bucket").agg(F.max("rank").alias("leader"))
    pivots = (
        lookup_join(ranked, max_ranks, ["bucket"], "inner")
        .groupBy("node")
        .agg(F.max("leader").node.alias("pivot"))
    )
    true_lit, false_lit = F.lit(True), F.lit(False)
    pair = F.array(
        _make_tile_member(true_lit, false_lit, "node", "node"),
        _make_tile_member(false_lit, true_lit, "pivot", "pivot"),
    )
    return pivots.where(F.col("node") != F.col("pivot")).select(pair.alias("members"))


def _open_tiles(postings: DataFrame, groups: DataFrame, tile_side: int) -> DataFrame:
    """Build tiles covering every pair of nodes that share a bucket but belong to different groups.

    Each bucket's nodes are hash-partitioned into blocks, with separate blocks for its largest group. Those blocks are
    not compared with each other, so a bucket with one huge group and a few other nodes takes linear work.
    """
    labeled = postings.join(groups, "node")
    group_sizes = labeled.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    bucket_sizes = group_sizes.groupBy("bucket").agg(
        F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("total")
    )
    block_counts = bucket_sizes.where(F.col("total") > F.col("main.n")).select(
        "bucket",
        F.col("main.group").alias("main"),
        F.ceil((F.col("total") - F.col("main.n")) / tile_side).alias("strays"),
        F.ceil(F.col("main.n") / tile_side).alias("mains"),
    )
    other_blocks = F.col("strays")
    main_blocks = F.col("mains")
    node_hash = F.xxhash64("node")
    is_main = F.col("group") == F.col("main")
    block = F.when(is_main, other_blocks + F.pmod(node_hash, main_blocks)).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    replicated = lookup_join(labeled, block_counts, ["bucket"], "inner").withColumns(
        {"own": block, "met": F.explode(paired_blocks)}
    )
    member = _make_tile_member(
        F.col("own") <= F.col("met"), F.col("own") >= F.col("met")
    )
    tiles = replicated.groupBy(
        "bucket", F.least("own", "met"), F.greatest("own", "met")
    )
    return (
        tiles.agg(F.sort_array(F.collect_list(member)).alias("members"))
        .select("members")
        .distinct()
    )


def _screen_tiles(
    tiles: DataFrame, texts: DataFrame, minhash: MinHash, quota: int
) -> DataFrame:
    members = tiles.select(
        F.xxhash64("members").alias("tile"), F.inline("members")
    ).join(texts.drop("text"), "node")
    sketches = members.groupBy("tile").agg(
        F.collect_list(F.struct(*members.drop("tile").columns)).alias("members")
    )
    return sketches.mapInArrow(
        partial(_generate_candidate_pairs, minhash, quota), "a bigint, b bigint"
    ).distinct()


def _build_verified_edges(
    pairs: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    for side in "ab":
        pairs = lookup_join(
            pairs,
            texts.select("node", "text").toDF(side, f"text_{side}"),
            [side],
            "inner",
        )
    return materialize(
        pairs.mapInArrow(partial(_verify_pairs, minhash), "a bigint, b bigint")
    )


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    if edges.isEmpty():
        return groups
    for side in "ab":
        edges = lookup_join(edges, groups.toDF(side, f"group_{side}"), [side], "inner")
    components = connected_components(edges.select("group_a", "group_b")).toDF(
        "group", "united"
    )
    merged_group = F.coalesce("united", "group").alias("group")
    return materialize(
        lookup_join(groups, components, ["group"]).select("node", merged_group)
    )


def _group_nodes(
    postings: DataFrame, texts: DataFrame, minhash: MinHash, tile_side: int
) -> DataFrame:
    postings = _prune_postings(postings, texts, minhash)
    groups = texts.select("node", F.col("node").alias("group"))
    groups = _merge_groups(
        groups,
        _build_verified_edges(
            _screen_tiles(_build_pivot_tiles(postings), texts, minhash, 1),
            texts,
            minhash,
        ),
    )
    quota = 4
    while True:
        pairs = materialize(
            _screen_tiles(
                _open_tiles(postings, groups, tile_side), texts, minhash, quota
            )
        )
        groups = _merge_groups(groups, _build_verified_edges(pairs, texts, minhash))
        deferred_nodes = pairs.where(F.col("b").isNull()).select(
            F.col("a").alias("node")
        )
        if deferred_nodes.isEmpty():
            return groups
        postings = materialize(postings.join(deferred_nodes, "node", "left_semi"))
        quota = 8 * quota


def _group_rows(documents: DataFrame, minhash: MinHash, tile_side: int) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with the key of its group's canonical row as ``first``."""
    rows = documents.select(row_key().alias("key"), "text")
    sketch_schema = f"{rows.select('key').schema.toDDL()}, {_SKETCH_COLUMNS}"
    sketches = materialize(
        rows.mapInArrow(partial(_compute_sketches, minhash), sketch_schema)
    )
    distinct = _deduplicate_by_key(
        sketches.where(F.col("n_shingles") > 0),
        "key.digest",
        F.asc_nulls_last("key.doc_id"),
    )
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))

    exploded = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        exploded.groupBy("bucket")
        .agg((F.count("*") - 1).alias("mates"))
        .where(F.col("mates") > 0)
    )
    postings = materialize(lookup_join(exploded, shared_buckets, ["bucket"], "inner"))
    candidates = nodes.drop("buckets").join(postings, "node", "left_semi")
    candidate_texts = _deduplicate_by_key(
        rows.join(candidates, "key"), "key", F.col("node")
    ).drop("key")
    text_schema = f"{candidate_texts.schema.toDDL()}, parity array<bigint>"
    texts = materialize(
        candidate_texts.mapInArrow(partial(_add_parity_bitmap, minhash), text_schema)
    )

    grouped = nodes.join(
        _group_nodes(postings, texts, minhash, tile_side), "node", "left"
    )
    grouped = grouped.select("key.*", F.coalesce("group", "node").alias("group"))
    min_key = F.min(
        F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "digest")
    ).dropFields("lacks_id")
    labeled = lookup_join(
        grouped,
        grouped.groupBy("group").agg(min_key.alias("first")),
        ["group"],
        "inner",
    )
    members = lookup_join(
        sketches.select("key", "key.digest", "n_shingles"),
        labeled.drop("group", "doc_id"),
        ["digest"],
    )
    return members.select(
        "key", "n_shingles", F.coalesce("first", "key").alias("first")
    )


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_side: int = 256
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept`` flag.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts as a single
    shingle. Null texts and texts with no words never match. Grouping depends only on the text, so duplicate rows get
    identical results. A row with a null id is kept only if it is the canonical row of a group whose ids are all null.
    Other columns are not read. Texts are never truncated, the similarity threshold is inclusive, and empty input
    returns no rows. ``tile_side`` bounds task size and does not affect the result.
    """
    grouped = run_steps(
        documents.sparkSession, lambda: _group_rows(documents, minhash, tile_side)
    )
    key, canonical_key = F.col("key"), F.col("first")
    is_canonical = F.coalesce(key.doc_id == canonical_key.doc_id, key == canonical_key)
    return grouped.select(
        "key.doc_id",
        "n_shingles",
        canonical_key.doc_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_side: int = 256
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns.

    The row with the smallest id is kept, with ties broken by hash. Rows with dissimilar texts are all retained, even
    if their ids are duplicated or null.
    """

    def find_duplicate_keys() -> DataFrame:
        is_canonical = (F.col("key") == F.col("first")).alias("is_first")
        key_counts = (
            _group_rows(documents, minhash, tile_side)
            .groupBy("key", is_canonical)
            .count()
        )
        return key_counts.where(~F.col("is_first") | (F.col("count") > 1))

    duplicate_keys = run_steps(documents.sparkSession, find_duplicate_keys)
    unique_rows = exclude_keys(documents, row_key(), duplicate_keys)
    tied_keys = materialize(duplicate_keys.where("is_first"))
    if tied_keys.isEmpty():
        return unique_rows
    tied_rows = to_keyed_rows(documents, row_key()).join(tied_keys, "key", "left_semi")
    return unique_rows.union(
        _deduplicate_by_key(
            tied_rows, "key", F.xxhash64(F.col("row").cast("string"))
        ).select("row.*")
    )


def document_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 85%."""
    return find_near_duplicate_groups(
        RawTables(spark, data_dir)["documents"],
        MinHash(shingle_words=3, min_percent=85),
    )

"""Exact row numbers, ranks and running totals that avoid single-partition windows.

A window ordered over a whole table, or over one very large group, runs in a single task. These operators
range-partition the rows into sorted partitions of similar size. Each partition is numbered independently and
then offset by the totals of the preceding partitions, which requires only one small row per partition.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.frames import literal_frame
from tillmart.storage.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n_rows(
    df: DataFrame, order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1 in ``rank_col``. A per-partition top-N avoids a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def sort_into_partitions(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort, adding ``_slice`` (partition id) and ``_serial`` (consecutive within a partition).

    The result is materialized because Spark samples the range boundaries, so they could change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, count: str | None = None
) -> DataFrame:
    """Add a 1-based row number. ``order_by`` must have no ties. ``count`` names an optional total row count column."""
    partitioned_df = sort_into_partitions(df, order_by)
    partition_stats = sorted(
        partitioned_df.groupBy("_slice")
        .agg(F.min("_serial").alias("first"), F.count("*").alias("size"))
        .collect()
    )
    cumulative_counts = [0, *accumulate(stats.size for stats in partition_stats)]
    offsets = [
        (stats["_slice"], cumulative_counts[index] + 1 - stats.first)
        for index, stats in enumerate(partition_stats)
    ]
    offsets_df = F.broadcast(
        literal_frame(df.sparkSession, offsets, "_slice int, _shift bigint")
    )
    numbered_df = partitioned_df.join(offsets_df, "_slice").select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )
    return (
        numbered_df.withColumn(count, F.lit(cumulative_counts[-1]).cast("bigint"))
        if count
        else numbered_df
    )


def with_exclusive_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows with the same key. ``order_by`` must have no ties."""
    partitioned_df = sort_into_partitions(df, [*keys, *order_by]).withColumn(
        "_group", F.struct(*keys)
    )

    def sum_preceding(window) -> Column:
        return F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    # Only a partition's first key can start in an earlier partition, so at most one row per partition is broadcast.
    offsets_df = (
        partitioned_df.groupBy("_slice", "_group")
        .agg(F.sum(value_col).alias(value_col))
        .select(
            "_slice",
            "_group",
            sum_preceding(Window.partitionBy("_group").orderBy("_slice")).alias(
                "_carried"
            ),
        )
        .where(F.col("_carried").isNotNull())
    )
    local_total = sum_preceding(
        Window.partitionBy("_slice", "_group").orderBy(*order_by)
    )
    running_total = F.coalesce(local_total, F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return partitioned_df.join(
        F.broadcast(offsets_df), ["_slice", "_group"], "left"
    ).select(*df.columns, running_total.alias(output_col))


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank rows within each key by ``value_col`` descending, nulls last. Ties share a rank and leave a gap.

    ``df`` is scanned twice, so it should be cheap to read.
    """
    join_key = F.struct(*keys, value_col).alias("_level")
    tie_counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("_ties"))
    preceding_counts_df = with_exclusive_running_total(
        tie_counts_df, keys, [F.desc_nulls_last(value_col)], "_ties", "_ahead"
    )
    ranks_df = preceding_counts_df.select(
        join_key, (F.col("_ahead") + 1).alias(output_col)
    )
    return df.select("*", join_key).join(ranks_df, "_level").drop("_level")


def tile(row_number: Column, count: Column, num_tiles: int) -> Column:
    """Return a row number's NTILE bucket, from 1 to ``num_tiles``. Sizes differ by at most one, larger buckets first."""
    base_size = F.floor(count / num_tiles)
    num_large_tiles = count % num_tiles
    rows_in_large_tiles = num_large_tiles * (base_size + 1)
    small_tile_number = num_large_tiles + F.ceil(
        F.try_divide(row_number - rows_in_large_tiles, base_size)
    )
    return (
        F.when(row_number <= rows_in_large_tiles, F.ceil(row_number / (base_size + 1)))
        .otherwise(small_tile_number)
        .cast("int")
    )

"""Deduplication, top-N selection and null-safe semi and anti joins by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order_by`` and numbered from 1 in ``rank_col``.

    Spark applies limits of up to 1,000 in each task before the shuffle, so a hot key shuffles at most
    ``limit`` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= limit
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls are treated as oldest."""
    return top_n_per_key(
        df, keys, [F.desc_nulls_last(column) for column in order_by], 1, "_copy"
    ).drop("_copy")


def _filter_by_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right_df.select(*[F.col(key).alias(f"_other_{key}") for key in keys])
    return left_df.join(
        right_keys, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys], how
    )


def null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with a matching key in ``right_df``, treating nulls as equal."""
    return _filter_by_keys(left_df, right_df, keys, "left_semi")


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no matching key in ``right_df``, treating nulls as equal."""
    return _filter_by_keys(left_df, right_df, keys, "left_anti")

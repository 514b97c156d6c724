"""Collect ordered lists per key in pages, so no single task sorts or buffers all of a hot key's individual rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.operators.ranking import SortOrder, sort_into_partitions

PAGE_SIZE = 4096


def _collect_ordered_values(order_col: str, value: Column) -> Column:
    """Collect the non-null values into an array sorted by ``order_col``."""
    entry = F.when(value.isNotNull(), F.struct(order_col, value.alias("value")))
    return F.sort_array(F.collect_list(entry))["value"]


def collect_ordered_pages(
    df: DataFrame,
    key: str,
    order_by: SortOrder,
    list_columns: Mapping[str, Column],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Split each key's sorted rows into pages of at most ``page_size`` rows.

    Each page has the key, a ``page`` value that increases in sort order, a ``rows`` count, and one array of non-null
    values per entry in ``list_columns``. Use pages when a key's values may be too large for a single row.
    """
    page = F.call_function("div", F.col("_serial"), F.lit(page_size))
    return (
        sort_into_partitions(df, [key, *order_by])
        .groupBy(key, page.alias("page"))
        .agg(
            F.count("*").alias("rows"),
            *[
                _collect_ordered_values("_serial", value).alias(name)
                for name, value in list_columns.items()
            ]
        )
    )


def collect_ordered_lists(
    df: DataFrame, key: str, order_by: SortOrder, list_columns: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key with its pages concatenated in order."""
    flattened = [
        F.flatten(_collect_ordered_values("page", F.col(name))).alias(name)
        for name in list_columns
    ]
    return (
        collect_ordered_pages(df, key, order_by, list_columns)
        .groupBy(key)
        .agg(F.sum("rows").alias("rows"), *flattened)
    )

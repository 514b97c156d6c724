"""Join keys for matching results back to their source rows, even when ids are duplicated or null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.storage.scratch import materialize


def row_key(*extra_cols: str) -> Column:
    """Build a null-safe join key from ``doc_id``, a 128-bit ``digest`` of the text and any extra columns."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).substr(1, 16)
    return F.struct("doc_id", digest.alias("digest"), *extra_cols)


def to_keyed_rows(documents: DataFrame, key: Column) -> DataFrame:
    """Return ``key`` and a ``row`` struct of all input columns, so their names cannot collide with an operator's."""
    return documents.select(key.alias("key"), F.struct("*").alias("row"))


def exclude_keys(documents: DataFrame, key: Column, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against the ``key`` column of ``exclusions``, preserving all input columns.

    The keys are materialized first so Spark knows their size. If they can be broadcast, no text is shuffled.
    """
    excluded_keys = materialize(exclusions.select("key").distinct())
    return (
        to_keyed_rows(documents, key)
        .join(excluded_keys, "key", "left_anti")
        .select("row.*")
    )

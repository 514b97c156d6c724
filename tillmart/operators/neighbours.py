"""Skew-tolerant lag and lead over time-ordered rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.times import time_bucket

_BUCKET_DURATION = timedelta(hours=1)


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: Column,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add the lag and lead of ``value`` per key as ``previous`` and ``next``, ordered by ``time`` and then ``ties``.

    Neither ``time`` nor ``value`` may be null; wrap a nullable value in a struct.

    Each key is split into hourly buckets, and interior rows are resolved within their bucket. Only each bucket's first
    and last rows enter the key's cross-bucket window partition, so its size is bounded by time span, not row count.
    """
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(time, *ties)
    bucketed_df = df.withColumn(
        "_slot", time_bucket(F.col(time), _BUCKET_DURATION)
    ).withColumns(
        {
            "previous": F.lag(value).over(bucket_window),
            "next": F.lead(value).over(bucket_window),
        }
    )
    is_interior = F.col("previous").isNotNull() & F.col("next").isNotNull()
    boundary_window = Window.partitionBy(*keys, "_slot").orderBy(time, *ties)
    return (
        bucketed_df.withColumn("_slot", F.when(is_interior, F.col("_slot")))
        .withColumns(
            {
                "previous": F.coalesce("previous", F.lag(value).over(boundary_window)),
                "next": F.coalesce("next", F.lead(value).over(boundary_window)),
            }
        )
        .drop("_slot")
    )

"""Mergeable quantile sketches as tables of counts. See Masson, Rim and Lee, "DDSketch" (2019).

Values are assigned to logarithmic buckets, and a sketch has one row per bucket, with its ``value`` and count ``n``.
Sketch size depends only on the value range: at 0.5% relative accuracy, there are 230 buckets per order of magnitude.
Merging sums the counts, so unlike sketches that sample or compress, results do not depend on partitioning or task
completion order. The bucket is part of every shuffle key, which spreads large groups across partitions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ACCURACY = 0.005


def build_sketch(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    accuracy: float = RELATIVE_ACCURACY,
) -> DataFrame:
    """Build a quantile sketch of the finite values per key, with a relative error of at most ``accuracy``.

    Null values are skipped, and a null key forms its own group.
    """
    gamma = (1 + accuracy) / (1 - accuracy)
    magnitude = (1 - accuracy) * F.pow(
        gamma, F.ceil(F.log(F.abs(value)) / math.log(gamma))
    )
    bucket_value = F.when(value == 0, 0.0).otherwise(F.signum(value) * magnitude)
    return (
        df.where(value.isNotNull())
        .groupBy(*keys, bucket_value.alias("value"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same accuracy into one per key. Equivalent to sketching their combined rows."""
    return sketches.groupBy(*keys, "value").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the count ``n`` per key and one quantile column per keyword argument.

    Each quantile is the smallest value whose cumulative fraction is at least the given probability.
    """
    window = Window.partitionBy(*keys)
    totals = {
        "up_to": F.sum("n").over(window.orderBy("value")),
        "total": F.sum("n").over(window),
    }
    quantiles = (
        F.min(
            F.when(F.col("up_to") >= probability * F.col("total"), F.col("value"))
        ).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        merge(sketches, keys)
        .withColumns(totals)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *quantiles)
    )

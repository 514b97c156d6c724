"""Many-to-one lookup joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.frames import evaluate_once


def _hide_partitioning(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(key, evaluate_once(F.col(key)))


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table, letting Spark broadcast it if it is small and split skewed partitions otherwise.

    AQE skew join optimization applies only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A lookup just aggregated by the join key breaks the first condition, and grouping
    the result by that key breaks the second. Hiding the partitioning from the optimizer in both places satisfies them.
    """
    return _hide_partitioning(
        df.join(_hide_partitioning(lookup, keys[0]), list(keys), how), keys[0]
    )

"""Temporal joins: point-in-time lookups, as-of joins and lookback joins.

A plain join on the key with a time condition compares every pair of rows that share a key, which is
quadratic for a hot key. These joins add a time bucket to the join key, so each row is compared only with
rows close to it in time and a hot key is spread across many tasks.
"""

from collections.abc import Sequence
from copy import copy
from datetime import timedelta
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.times import clock_seconds, time_bucket
from tillmart.operators.dedupe import latest_per_key
from tillmart.operators.lookups import lookup_join
from tillmart.operators.neighbours import with_lag_and_lead
from tillmart.storage.scratch import materialize

# Up to this many versions per key, comparing against every version is cheaper than bucketing by time.
SHORT_HISTORY_THRESHOLD = 64
# Maximum number of versions that a skew-aware lookup broadcasts, regardless of the size of the history.
MAX_BROADCAST_VERSIONS = 200_000

_TIMESTAMP_RESOLUTION = timedelta(microseconds=1)


def _history_bucket(time: Column) -> Column:
    """Return the equal-width bucket of a long history that contains ``time``. All other keys use bucket 0."""
    fraction = (clock_seconds(time) - F.col("_first")) / (
        F.col("_last") - F.col("_first") + 1
    )
    return F.greatest(
        F.least(F.floor(fraction * F.col("_slots")), F.col("_slots")), F.lit(0)
    )


class History:
    """Point-in-time lookup over SCD Type 2 versions, valid from ``valid_from`` until ``valid_to`` (exclusive).

    A null ``valid_to`` is open-ended. ``versions`` is scanned more than once, so it should be materialized. Its
    stored size then also determines whether Spark broadcasts it. A key with a long history is split into as many
    time buckets as it has versions, which at most doubles its row count.
    """

    def __init__(self, versions: DataFrame, keys: Sequence[str]):
        self.versions = versions
        self.keys = list(keys)
        self._is_broadcast = False
        long_histories = (
            versions.groupBy(*keys)
            .agg(
                F.count("*").alias("_slots"),
                clock_seconds(F.min("valid_to")).alias("_first"),
                clock_seconds(F.max("valid_from")).alias("_last"),
            )
            .where(
                (F.col("_slots") > SHORT_HISTORY_THRESHOLD)
                & (F.col("_first") <= F.col("_last"))
            )
        )
        self._long_histories = (
            None if long_histories.isEmpty() else materialize(long_histories)
        )

    def broadcast(self, versions: DataFrame) -> Self:
        """Return a copy that broadcasts ``versions``, the full history of a small set of keys, to avoid a shuffle."""
        lookup = copy(self)
        lookup.versions, lookup._is_broadcast = versions, True
        return lookup

    def look_up(self, df: DataFrame, time: Column) -> DataFrame:
        """Left join each row to the version of its key with ``valid_from <= time < valid_to``."""
        versions, join_keys, valid_from, valid_to = (
            self.versions,
            self.keys,
            F.col("valid_from"),
            F.col("valid_to"),
        )
        output_cols = [
            *df.columns,
            *versions.drop(*join_keys, "valid_from", "valid_to").columns,
        ]
        if self._long_histories is not None:
            covered_buckets = F.explode(
                F.sequence(_history_bucket(valid_from), _history_bucket(valid_to))
            )
            versions = materialize(self._with_slot(versions, covered_buckets))
            df, join_keys = self._with_slot(df, _history_bucket(time)), [
                *join_keys,
                "_slot",
            ]
        versions = versions.withColumnsRenamed(
            {column: f"_version_{column}" for column in join_keys}
        )
        versions = F.broadcast(versions) if self._is_broadcast else versions
        key_conditions = [
            F.col(column) == F.col(f"_version_{column}") for column in join_keys
        ]
        return df.join(
            versions,
            [
                *key_conditions,
                valid_from <= time,
                valid_to.isNull() | (time < valid_to),
            ],
            "left",
        ).select(*output_cols)

    def _with_slot(self, df: DataFrame, bucket: Column) -> DataFrame:
        return df.join(self._long_histories, self.keys, "left").select(
            *df.columns, bucket.alias("_slot")
        )


class SplitHistory:
    """A history lookup that broadcasts the most frequent keys in ``probe_df``, up to ``max_versions`` versions in total.

    Only rows with other keys are shuffled. ``probe_df`` affects performance only, so an estimate is sufficient.
    """

    def __init__(
        self,
        history: History,
        probe_df: DataFrame,
        max_versions: int = MAX_BROADCAST_VERSIONS,
    ):
        versions, keys = history.versions, history.keys
        self._whole, self._popular_keys = history, None
        if versions.count() > max_versions:
            version_counts = versions.groupBy(*keys).agg(F.count("*").alias("versions"))
            # Score keys by probe rows per version. The log scale limits this to a few hundred distinct scores.
            score = F.floor(8 * F.log2(F.col("count") / F.col("versions"))).alias(
                "grade"
            )
            scored_df = materialize(
                probe_df.groupBy(*keys)
                .count()
                .join(version_counts, keys)
                .select(*keys, "versions", score)
            )
            versions_per_score = sorted(
                scored_df.groupBy("grade").sum("versions").collect(), reverse=True
            )
            running_totals = accumulate(size for _, size in versions_per_score)
            broadcast_scores = [
                row.grade
                for row, total in zip(versions_per_score, running_totals, strict=True)
                if total <= max_versions
            ]
            self._popular_keys = F.broadcast(
                scored_df.where(F.col("grade").isin(broadcast_scores)).select(*keys)
            )
            versions = materialize(
                versions.join(self._popular_keys, keys, "left_semi").select(
                    *versions.columns
                )
            )
        self._popular = history.broadcast(versions)

    def deal(self, df: DataFrame) -> list[tuple[DataFrame, History]]:
        """Split ``df`` into a broadcast subset and, if needed, a shuffled subset, each paired with its lookup."""
        if self._popular_keys is None:
            return [(df, self._popular)]
        history_by_join_type = {"left_semi": self._popular, "left_anti": self._whole}
        return [
            (df.join(self._popular_keys, history.keys, how), history)
            for how, history in history_by_join_type.items()
        ]


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    event_time: str,
    ties: Sequence[str],
) -> DataFrame:
    """Left join each row to the latest event with the same key that is strictly before ``time``.

    For events with the same timestamp, the greatest ``ties`` values take precedence. ``df`` is scanned twice.
    """
    matching_events = lookup_join(
        events.dropna(subset=event_time), df.select(*keys).distinct(), keys, "left_semi"
    )
    deduped_events = latest_per_key(matching_events, [*keys, event_time], ties)
    versions = with_lag_and_lead(
        deduped_events, keys, event_time, F.col(event_time)
    ).select(
        *events.columns,
        F.col(event_time).alias("valid_from"),
        F.col("next").alias("valid_to"),
    )
    return History(materialize(versions), keys).look_up(
        df, F.col(time) - F.lit(_TIMESTAMP_RESOLUTION)
    )


def lookback_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    event_time: str,
    window: timedelta,
) -> DataFrame:
    """Inner join each row to the events with the same key where ``time - window <= event_time < time``.

    Each row is exploded into the five time buckets that its window overlaps, so few candidate pairs are discarded.
    """
    bucket_width = max(window / 4, timedelta(seconds=1))
    end = F.col(time)
    start = F.col(time) - F.lit(window)
    event_ts = F.col(event_time)
    probe_df = df.withColumn(
        "_slot",
        F.explode(
            F.sequence(time_bucket(start, bucket_width), time_bucket(end, bucket_width))
        ),
    )
    bucketed_events = events.withColumn("_slot", time_bucket(event_ts, bucket_width))
    return (
        probe_df.join(bucketed_events, [key, "_slot"])
        .where((start <= event_ts) & (event_ts < end))
        .drop("_slot")
    )

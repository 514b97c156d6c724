"""Sessionization: split each key's events into sessions wherever inactivity exceeds a given gap.

Events in the same gap-wide time bucket always share a session, so they are pre-aggregated to one span per
bucket. Windows then run over spans, whose count per key is bounded by the time range, even for hot keys like crawlers.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.times import time_bucket
from tillmart.operators.ranking import with_global_row_number


def activity_spans(
    events: DataFrame, key: str, time: str, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Aggregate to one row per key and ``slot``, with ``session_start``, ``session_end`` and an ``events`` count."""
    return events.groupBy(key, time_bucket(F.col(time), gap).alias("slot")).agg(
        F.min(time).alias("session_start"),
        F.max(time).alias("session_end"),
        F.count("*").alias("events"),
        *extra_aggs,
    )


def _with_session_no(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    window = Window.partitionBy(key).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_previous_end.isNull() | (
        F.col("session_start") > max_previous_end + F.lit(gap)
    )
    return spans.withColumn("_opens", is_new_session).withColumn(
        "session_no", F.count_if("_opens").over(window)
    )


def merge_spans(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge spans that overlap or are at most ``gap`` apart. The input may include previously built sessions."""
    return (
        _with_session_no(spans, key, gap)
        .groupBy(key, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("session_no")
    )


def sessionize(
    events: DataFrame, key: str, time: str, tiebreaker: str, gap: timedelta, entry: str
) -> DataFrame:
    """Add ``session_no``, ``event_no``, ``session_start`` and the session's first non-null ``entry`` value.

    The last of these is named ``entry_<entry>``. ``tiebreaker`` orders events with the same timestamp.
    """
    numbered_df = with_global_row_number(events, [key, time, tiebreaker], "_position")
    first_entry = F.min(F.when(F.col(entry).isNotNull(), F.struct("_position", entry)))
    spans = activity_spans(
        numbered_df,
        key,
        time,
        gap,
        F.min("_position").alias("_first"),
        first_entry.alias("_entry"),
    )
    session_window = Window.partitionBy(key, "session_no")
    bucket_sessions = _with_session_no(spans, key, gap).select(
        key,
        "slot",
        "session_no",
        *[
            F.min(column).over(session_window).alias(column)
            for column in ("_first", "session_start", "_entry")
        ],
    )
    return (
        numbered_df.withColumn("slot", time_bucket(F.col(time), gap))
        .join(bucket_sessions, [key, "slot"])
        .select(
            *events.columns,
            "session_no",
            (F.col("_position") - F.col("_first") + 1).alias("event_no"),
            "session_start",
            F.col("_entry")[entry].alias(f"entry_{entry}"),
        )
    )

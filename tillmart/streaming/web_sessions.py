"""Streaming sessionization of web events per device. A late event may merge two sessions."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmart.frames import union_all
from tillmart.functions.times import to_local_date
from tillmart.operators.sessions import activity_spans, merge_spans
from tillmart.plans.staging import WEB_EVENT_FIELDS, parse_json_documents
from tillmart.sources.feeds import WEB_EVENTS
from tillmart.sources.raw import RawTables
from tillmart.storage.merge import get_partition_days, insert_missing, replace_rows
from tillmart.storage.scratch import materialize
from tillmart.streaming.runner import MicroBatch, StreamSource, create_raw_source, start
from tillmart.warehouse import TableSpec, Warehouse
from tillmart.web.sessions import DEVICE, SESSION_GAP

_EVENT_COLUMNS = ("event_id", DEVICE, "event_ts")

SEEN_EVENTS = TableSpec(
    "seen_web_events",
    key=("event_date", *_EVENT_COLUMNS),
    day_column="event_date",
    cluster_by=("event_id",),
)
SESSIONS = TableSpec(
    "web_sessions",
    key=(DEVICE, "session_start"),
    day_column="end_date",
    cluster_by=(DEVICE,),
)


def _build_sessions(spans_df: DataFrame) -> DataFrame:
    return merge_spans(spans_df, DEVICE, SESSION_GAP).withColumn(
        "end_date", to_local_date("session_end")
    )


def _get_extendable_sessions(sessions_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return the stored sessions that end no earlier than one session gap before their device's first new activity."""
    cutoffs_df = spans_df.groupBy(DEVICE).agg(
        (F.min("session_start") - F.lit(SESSION_GAP)).alias("earliest")
    )
    recent_df = sessions_df.where(
        F.col("end_date") >= cutoffs_df.agg(F.min(to_local_date("earliest"))).scalar()
    )
    return (
        recent_df.join(cutoffs_df, DEVICE)
        .where(F.col("session_end") >= F.col("earliest"))
        .drop("earliest")
    )


def _extend_sessions(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Insert unseen events tagged with the batch ID, then merge the events with that ID into the sessions table."""
    seen_table = warehouse.table(SEEN_EVENTS)
    sessions_table = warehouse.table(SESSIONS)
    if batch.is_in(sessions_table):
        return
    parsed_df = parse_json_documents(
        batch.rows, {name: WEB_EVENT_FIELDS[name] for name in _EVENT_COLUMNS}
    )
    events_df = materialize(
        parsed_df.select(*_EVENT_COLUMNS, to_local_date("event_ts").alias("event_date"))
        .dropna()
        .distinct()
    )
    insert_missing(
        seen_table,
        events_df.withColumn("_batch", F.lit(batch.number).cast("bigint")),
        SEEN_EVENTS.key,
    )

    new_events_df = seen_table.read(get_partition_days(seen_table, events_df)).where(
        F.col("_batch") == batch.number
    )
    spans_df = activity_spans(new_events_df, DEVICE, "event_ts", SESSION_GAP)
    if sessions_table.exists:
        spans_df = materialize(spans_df)
        existing_df = materialize(
            _get_extendable_sessions(sessions_table.read(), spans_df)
        )
        replace_rows(
            sessions_table,
            existing_df,
            materialize(_build_sessions(union_all([existing_df, spans_df]))),
            SESSIONS.key,
            batch.marks,
        )
    else:
        sessions_table.overwrite(_build_sessions(spans_df), batch.marks)


def start_web_sessions(
    source: StreamSource,
    warehouse: Warehouse,
    interval: timedelta | None = timedelta(minutes=1),
) -> StreamingQuery:
    """Start a stream that maintains the sessions table from raw web event documents."""
    process_batch = partial(_extend_sessions, warehouse)
    return start(
        "web_sessions",
        source,
        warehouse,
        process_batch,
        interval,
        [SEEN_EVENTS, SESSIONS],
    )


def web_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw web events and return the resulting sessions."""
    warehouse = Warehouse.scratch(spark)
    source = create_raw_source(RawTables(spark, data_dir), WEB_EVENTS.table)
    start_web_sessions(source, warehouse, interval=None).awaitTermination()
    return warehouse.table(SESSIONS).read().drop("end_date")

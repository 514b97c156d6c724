"""Hourly counts of lines, baskets and returns per store, updated incrementally from till events."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmart.functions.times import to_local_date, hour_start
from tillmart.operators.dedupe import null_safe_semi_join
from tillmart.plans.staging import RETURN_PREFIX
from tillmart.sources.feeds import POS_SALES
from tillmart.sources.raw import RawTables
from tillmart.storage.merge import get_partition_days, upsert
from tillmart.storage.scratch import materialize
from tillmart.streaming.runner import MicroBatch, StreamSource, create_raw_source, start
from tillmart.warehouse import TableSpec, Warehouse

TILL_EVENTS = TableSpec(
    "till_events",
    day_column="sale_date",
    cluster_by=("window_start", "store_id", "transaction_id", "_file_row_number"),
)
HOURLY_COUNTS = TableSpec(
    "hourly_till_counts",
    key=("sale_date", "store_id", "window_start"),
    day_column="sale_date",
    cluster_by=("store_id",),
)


def compute_hourly_counts(events_df: DataFrame) -> DataFrame:
    """Count distinct lines, baskets and return baskets per store and hour, so duplicate events count once."""
    baskets_df = (
        events_df.dropna(subset=["transaction_id", "line_no", "window_start"])
        .groupBy(*HOURLY_COUNTS.key, "transaction_id")
        .agg(F.count_distinct("line_no").alias("lines"))
    )
    window_end = F.col("window_start") + F.lit(timedelta(hours=1))
    return baskets_df.groupBy(*HOURLY_COUNTS.key, window_end.alias("window_end")).agg(
        F.sum("lines").alias("lines"),
        F.count("*").alias("baskets"),
        F.count_if(F.col("transaction_id").startswith(RETURN_PREFIX)).alias(
            "return_baskets"
        ),
    )


def _update_hourly_counts(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Append a batch to the events table, then recompute the counts for each affected store and hour."""
    events_table = warehouse.table(TILL_EVENTS)
    counts_table = warehouse.table(HOURLY_COUNTS)
    batch_df = batch.rows.withColumns(
        {
            "sale_date": to_local_date("sold_at"),
            "window_start": hour_start(F.col("sold_at")),
        }
    )
    if not batch.is_in(events_table):
        events_table.append(batch_df, batch.marks)
    if not batch.is_in(counts_table):
        windows_df = materialize(batch_df.select(*HOURLY_COUNTS.key).distinct())
        window_events_df = null_safe_semi_join(
            events_table.read(days=get_partition_days(events_table, windows_df)),
            windows_df,
            HOURLY_COUNTS.key,
        )
        upsert(
            counts_table,
            compute_hourly_counts(window_events_df),
            HOURLY_COUNTS.key,
            marks=batch.marks,
        )


def start_till_counts(
    source: StreamSource,
    warehouse: Warehouse,
    interval: timedelta | None = timedelta(seconds=10),
) -> StreamingQuery:
    """Start a stream that maintains the events table and hourly counts. Late events count in their event-time window."""
    process_batch = partial(_update_hourly_counts, warehouse)
    return start(
        "till_counts",
        source,
        warehouse,
        process_batch,
        interval,
        [TILL_EVENTS, HOURLY_COUNTS],
    )


def pos_event_stream_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw sales lines as events and return the hourly counts."""
    warehouse = Warehouse.scratch(spark)
    source = create_raw_source(RawTables(spark, data_dir), POS_SALES.table)
    start_till_counts(source, warehouse, interval=None).awaitTermination()
    return warehouse.table(HOURLY_COUNTS).read().drop("sale_date")

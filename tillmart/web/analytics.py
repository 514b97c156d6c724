"""Flatten nested web analytics events, export them partitioned by day, and aggregate them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.values import finite, parse_compact_date
from tillmart.sources.raw import RawTables
from tillmart.storage.exports import DailyExport
from tillmart.storage.files import Folder
from tillmart.storage.table import TableLayout
from tillmart.warehouse import Warehouse

SOURCE = "site_analytics_events"
EXPORT_FOLDER = "analytics_export"


def flatten(events: DataFrame) -> DataFrame:
    """Flatten nested fields into one row per event. Missing structs or arrays produce nulls."""
    session_params = F.filter(
        "event_params", lambda param: param["key"] == "ga_session_id"
    )
    return events.select(
        parse_compact_date(F.col("event_date")).alias("event_date"),
        F.timestamp_micros("event_timestamp").alias("event_ts"),
        "event_name",
        "user_pseudo_id",
        F.get(session_params, 0)["value"]["int_value"].alias("session_id"),
        F.col("traffic_source.source").alias("traffic_source"),
        F.col("traffic_source.medium").alias("traffic_medium"),
        F.col("traffic_source.name").alias("traffic_campaign"),
        F.col("device.category").alias("device_category"),
        "geo.country",
        "ecommerce.transaction_id",
        F.col("ecommerce.purchase_revenue_in_usd").alias("purchase_revenue_usd"),
    )


def export_events(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write flattened events as Snappy Parquet partitioned by ``dt``, and return the full export.

    Only partitions for dates present in ``events`` are overwritten. Other partitions are preserved.
    """
    daily_export = DailyExport(
        warehouse.spark,
        warehouse.root,
        EXPORT_FOLDER,
        TableLayout("dt", ("event_ts", "user_pseudo_id")),
    )
    flat_events = flatten(events).withColumn("dt", F.col("event_date"))
    daily_export.replace_days(flat_events)
    return daily_export.read(flat_events.schema)


def aggregate_daily_purchases(
    exported_events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate purchases and revenue by day and traffic medium, reading only partitions in the date range."""
    return (
        exported_events.where(F.col("dt").between(start_date, end_date))
        .groupBy(
            F.col("dt").alias("event_day"), F.col("traffic_medium").alias("medium")
        )
        .agg(
            F.count_if(F.col("event_name") == "purchase").alias("purchases"),
            F.round(F.sum(finite(F.col("purchase_revenue_usd"))), 2).alias(
                "revenue_usd"
            ),
        )
    )


def aggregate_sessions(flat_events: DataFrame) -> DataFrame:
    """Aggregate events by user and session. If a traffic source field varies within a session, use its minimum."""
    return flat_events.groupBy("user_pseudo_id", "session_id").agg(
        F.min("event_ts").alias("session_start"),
        F.min("traffic_source").alias("source"),
        F.min("traffic_medium").alias("medium"),
        F.min("traffic_campaign").alias("campaign"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
        F.count("*").alias("events"),
    )


def count_event_params(events: DataFrame) -> DataFrame:
    """Count occurrences of each parameter key per event name."""
    param_keys = events.select(
        "event_name", F.explode("event_params.key").alias("param_key")
    )
    return param_keys.groupBy("event_name", "param_key").agg(
        F.count("*").alias("entries")
    )


def analytics_export_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export flattened events to a scratch warehouse and read them back."""
    return export_events(
        RawTables(spark, data_dir)[SOURCE], Warehouse.scratch(spark)
    ).drop("dt")


def analytics_daily_purchases(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 12, 1),
    end_date: date = date(2025, 12, 31),
) -> DataFrame:
    """Return daily purchases and revenue by traffic medium for the inclusive date range.

    Use the export in ``data_dir`` if it exists; otherwise create one in a scratch warehouse.
    """
    if Folder(spark, data_dir).exists(EXPORT_FOLDER):
        return aggregate_daily_purchases(
            spark.read.parquet(f"{data_dir}/{EXPORT_FOLDER}"), start_date, end_date
        )
    in_date_range = F.col("event_date").between(
        f"{start_date:%Y%m%d}", f"{end_date:%Y%m%d}"
    )
    events = RawTables(spark, data_dir)[SOURCE].where(in_date_range)
    return aggregate_daily_purchases(
        export_events(events, Warehouse.scratch(spark)), start_date, end_date
    )


def analytics_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return analytics sessions with their start time, traffic source and purchase count."""
    return aggregate_sessions(flatten(RawTables(spark, data_dir)[SOURCE]))


def analytics_param_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parameter key counts per event name for the raw analytics events."""
    return count_event_params(RawTables(spark, data_dir)[SOURCE])

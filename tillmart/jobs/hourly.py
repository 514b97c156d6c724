"""Hourly job that refreshes the customer segments and logs data freshness for the main feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.defaults import RUN_TIME
from tillmart.frames import union_all
from tillmart.functions.times import seconds_since
from tillmart.jobs.run_log import RunLog
from tillmart.marketing.rfm import SEGMENTS_TABLE, publish_segments, segment_summary
from tillmart.sources.raw import RawTables
from tillmart.warehouse import Warehouse

MONITORED_TABLES = ("pos_sales_lines", "crm_customer_docs", "ad_performance_docs")


def _minutes_since_loads(raw: RawTables, now: datetime) -> dict:
    lag_minutes = F.floor(seconds_since(F.max("_loaded_at"), now) / 60).alias("minutes")
    freshness_df = union_all(
        raw[name].agg(F.lit(name).alias("table_name"), lag_minutes)
        for name in MONITORED_TABLES
    )
    return {"minutes_since_load": dict(freshness_df.collect())}


def run_hourly(raw: RawTables, warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Run the hourly job and return a summary of the stored segments.

    The segment and freshness steps are independent, but ``published`` is logged only if both succeed. The
    ``finish`` entry is written even if a step fails.
    """
    run_log = RunLog(warehouse, "hourly", run_time)
    run_log.record("start")
    try:
        try:
            run_log.run(
                "segments",
                lambda: {
                    "customers": publish_segments(
                        raw["pos_sales_lines"], warehouse
                    ).count()
                },
            )
        finally:
            run_log.run("freshness", lambda: _minutes_since_loads(raw, run_time))
        run_log.record("published")
    finally:
        run_log.record("finish")
    return segment_summary(warehouse.table(SEGMENTS_TABLE).read())


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job once and return the customer count and spend per segment."""
    return run_hourly(RawTables(spark, data_dir), Warehouse.scratch(spark), RUN_TIME)

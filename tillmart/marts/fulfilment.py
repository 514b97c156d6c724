"""Accumulating snapshot fact for online orders: one row per order, updated as it reaches each milestone."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.keys import receipt_day
from tillmart.functions.times import to_local_date
from tillmart.functions.values import file_date
from tillmart.operators.lookups import lookup_join
from tillmart.sources.feeds import LOAD_ORDER_COLUMNS
from tillmart.sources.raw import RawTables, get_last_load_time
from tillmart.warehouse import TableSpec, Warehouse

MILESTONES = ("SHIPPED", "DELIVERED", "RETURNED", "CANCELLED")

# Reprocess exports loaded within this interval before the watermark, in case a load overlapped a previous run.
LOOKBACK = timedelta(days=1)

FULFILMENT_FACT = TableSpec(
    "order_fulfilment_fact",
    key=("order_id",),
    locator="_receipt_day",
    day_column="placed_date",
    cluster_by=("order_id",),
)


def order_milestones(raw_lines: DataFrame) -> DataFrame:
    """Aggregate all raw lines to one row per order, dating each milestone by the first export that reported it."""
    status = F.upper("order_status")
    milestone_dates = {
        f"{name.lower()}_date": F.when(status == name, file_date("_file_name"))
        for name in MILESTONES
    }
    status_by_load_order = F.when(
        status.isNotNull(), F.struct(*LOAD_ORDER_COLUMNS, status.alias("status"))
    )
    return (
        raw_lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min(to_local_date("ordered_at")).alias("placed_date"),
            *[
                F.min(export_date).alias(name)
                for name, export_date in milestone_dates.items()
            ],
            F.max(status_by_load_order)["status"].alias("current_status"),
            F.count_distinct("order_line").alias("order_lines"),
            F.max("_loaded_at").alias("_loaded_at"),
        )
        .withColumns(
            {
                "days_to_ship": F.datediff("shipped_date", "placed_date"),
                "days_to_deliver": F.datediff("delivered_date", "placed_date"),
                FULFILMENT_FACT.locator: receipt_day("order_id"),
            }
        )
    )


def refresh_fulfilment_fact(raw_lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the orders exported since the last run, including the lookback window, and return the table."""
    table = warehouse.table(FULFILMENT_FACT)
    if table.exists and (watermark := get_last_load_time(table.read())):
        recent_lines = raw_lines.where(F.col("_loaded_at") > watermark - LOOKBACK)
        raw_lines = lookup_join(
            raw_lines,
            recent_lines.select("order_id").distinct(),
            ["order_id"],
            "left_semi",
        )
    return warehouse.merge(FULFILMENT_FACT, order_milestones(raw_lines))


def order_fulfilment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return online orders with the date each milestone was first seen."""
    raw_lines = RawTables(spark, data_dir)["ecom_order_lines"]
    return refresh_fulfilment_fact(raw_lines, Warehouse.scratch(spark)).drop(
        "_loaded_at", FULFILMENT_FACT.locator
    )

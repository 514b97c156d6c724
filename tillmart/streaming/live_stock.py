"""Live stock per store and product: the latest stock count minus units sold since, refreshed as sales stream in."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmart.concurrency import run_concurrently
from tillmart.frames import union_all
from tillmart.plans import inventory
from tillmart.sources.feeds import ERP_INVENTORY, POS_SALES
from tillmart.sources.raw import RawTables, get_last_load_time
from tillmart.streaming.clean_sales import CLEAN_SALES, KEYLESS_SALES, merge_batch
from tillmart.streaming.runner import MicroBatch, StreamSource, create_raw_source, start
from tillmart.warehouse import TableSpec, Warehouse

REFRESH_INTERVAL = timedelta(minutes=5)

DAILY_UNITS = TableSpec(
    "daily_units", day_column="sale_date", cluster_by=inventory.STORE_SKU_KEY
)
LATEST_COUNTS = TableSpec("latest_stock_counts")
LIVE_STOCK = TableSpec("live_stock")


def _refresh_daily_units(warehouse: Warehouse) -> DataFrame:
    """Recompute daily units for changed sales partitions, including those that a corrected line moved out of."""
    sales_table = warehouse.table(CLEAN_SALES)
    units_table = warehouse.table(DAILY_UNITS)
    sales_version = sales_table.version
    changed_days = sales_table.days_changed_since(units_table.mark(CLEAN_SALES.name, 0))
    units_table.replace_days(
        inventory.daily_units(sales_table.read(changed_days), "qty"),
        changed_days,
        {CLEAN_SALES.name: sales_version},
    )
    return units_table.read()


def _refresh_latest_counts(
    warehouse: Warehouse, raw_inventory_df: DataFrame
) -> DataFrame:
    """Update the latest stock count per store and SKU with the counts loaded since the last refresh."""
    table = warehouse.table(LATEST_COUNTS)
    if table.exists and (last_load_time := get_last_load_time(table.read())):
        raw_inventory_df = union_all(
            [
                table.read(),
                raw_inventory_df.where(F.col("_loaded_at") >= last_load_time),
            ]
        )
    return warehouse.publish(
        LATEST_COUNTS, inventory.latest_stock_counts(raw_inventory_df)
    )


def start_live_stock(
    source: StreamSource,
    warehouse: Warehouse,
    interval: timedelta | None = REFRESH_INTERVAL,
    raw_dir: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains both live stock and clean sales, so the standalone sales merge is not needed.

    Each batch rereads the raw inventory from ``raw_dir``, which defaults to the warehouse root.
    """
    spark = warehouse.spark

    def refresh_stock_counts() -> DataFrame:
        return _refresh_latest_counts(
            warehouse, RawTables(spark, raw_dir or warehouse.root)[ERP_INVENTORY.table]
        )

    def refresh_sales(batch: MicroBatch) -> DataFrame:
        merge_batch(warehouse, batch)
        return _refresh_daily_units(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        counts_df, units_df = run_concurrently(
            spark, refresh_stock_counts, lambda: refresh_sales(batch)
        )
        recent_units_df = units_df.where(
            F.col("sale_date") >= counts_df.agg(F.min("snapshot_date")).scalar()
        )
        warehouse.publish(LIVE_STOCK, inventory.live_stock(counts_df, recent_units_df))

    return start(
        "live_stock",
        source,
        warehouse,
        process_batch,
        interval,
        [CLEAN_SALES, KEYLESS_SALES],
    )


def live_stock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw sales lines and return the resulting live stock."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    source = create_raw_source(raw, POS_SALES.table)
    start_live_stock(
        source, warehouse, interval=None, raw_dir=data_dir
    ).awaitTermination()
    return warehouse.table(LIVE_STOCK).read()

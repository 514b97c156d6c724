"""Streaming upsert of newly loaded sales lines into a clean table that holds the latest record per key."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmart.functions.keys import receipt_day
from tillmart.functions.times import to_local_date
from tillmart.operators.dedupe import latest_per_key
from tillmart.sources.feeds import LOAD_ORDER_COLUMNS, POS_SALES
from tillmart.sources.raw import RawTables
from tillmart.storage.merge import upsert
from tillmart.streaming.runner import MicroBatch, StreamSource, create_raw_source, start
from tillmart.warehouse import TableSpec, Warehouse

CLEAN_SALES = TableSpec(
    "clean_sales_lines",
    key=("transaction_id", "line_no"),
    locator="_receipt_day",
    day_column="sale_date",
    cluster_by=("store_id", "transaction_id", "line_no"),
    lookup_by=("loyalty_id",),
)
KEYLESS_SALES = TableSpec("keyless_sales_lines")

_SALES_LINE_COLUMNS = (
    "transaction_id",
    "line_no",
    "store_id",
    "sku",
    "qty",
    "unit_price",
    "discount",
    "loyalty_id",
    "sold_at",
)


def merge_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Deduplicate and upsert a batch of raw sales lines into the clean table, quarantining rows with null keys."""
    clean_table = warehouse.table(CLEAN_SALES)
    quarantine_table = warehouse.table(KEYLESS_SALES)
    has_key = F.col("transaction_id").isNotNull() & F.col("line_no").isNotNull()
    if not batch.is_in(quarantine_table) and not batch.rows.where(~has_key).isEmpty():
        quarantine_table.append(batch.rows.where(~has_key), batch.marks)
    if not batch.is_in(clean_table):
        latest_df = latest_per_key(
            batch.rows.where(has_key), CLEAN_SALES.key, LOAD_ORDER_COLUMNS
        ).select(*_SALES_LINE_COLUMNS, *LOAD_ORDER_COLUMNS)
        updates_df = latest_df.withColumns(
            {
                CLEAN_SALES.locator: receipt_day("transaction_id"),
                "sale_date": to_local_date("sold_at"),
            }
        )
        upsert(
            clean_table,
            updates_df,
            CLEAN_SALES.key,
            newest_by=LOAD_ORDER_COLUMNS,
            locator=CLEAN_SALES.locator,
            marks=batch.marks,
        )


def start_sales_merge(
    source: StreamSource,
    warehouse: Warehouse,
    interval: timedelta | None = timedelta(minutes=1),
) -> StreamingQuery:
    """Start a stream that upserts raw sales lines into the clean sales table."""
    process_batch = partial(merge_batch, warehouse)
    return start(
        "sales_merge",
        source,
        warehouse,
        process_batch,
        interval,
        [CLEAN_SALES, KEYLESS_SALES],
    )


def pos_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw sales lines into the clean sales table and return its rows."""
    warehouse = Warehouse.scratch(spark)
    source = create_raw_source(RawTables(spark, data_dir), POS_SALES.table)
    start_sales_merge(source, warehouse, interval=None).awaitTermination()
    return (
        warehouse.table(CLEAN_SALES).read().select(*_SALES_LINE_COLUMNS, "_loaded_at")
    )

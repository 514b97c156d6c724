"""Inventory models: the daily snapshot fact and live stock levels between snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.keys import hash_key
from tillmart.functions.money import TOTAL_AMOUNT, coalesce_zero, total
from tillmart.functions.times import date_key, to_local_date
from tillmart.operators.dedupe import latest_per_key
from tillmart.operators.time_joins import History
from tillmart.plans.dimensions import with_product_version, with_store
from tillmart.sources.feeds import LOAD_ORDER_COLUMNS
from tillmart.storage.packing import ColumnEncoding

STORE_SKU_KEY = ["store_id", "sku"]

_QUANTITY_TYPE = "decimal(12,2)"


def _inventory_key() -> Column:
    return hash_key("snapshot_date", *STORE_SKU_KEY)


FACT_PACKING = ColumnEncoding(
    lambda: {"inventory_key": _inventory_key(), "store_sk": hash_key("store_id")},
    ("snapshot_date", *STORE_SKU_KEY),
    digests=("product_sk",),
)


def daily_units(pos_lines: DataFrame, quantity_col: str = "quantity") -> DataFrame:
    """Aggregate deduplicated POS lines to ``units_sold`` and ``last_sale_at`` per store, SKU and ``sale_date``."""
    # Group in the same column order as the inventory key, so that joining the two needs no extra shuffle.
    return (
        pos_lines.dropna(subset=[*STORE_SKU_KEY, "sold_at"])
        .groupBy(to_local_date("sold_at").alias("sale_date"), *STORE_SKU_KEY)
        .agg(
            total(quantity_col).alias("units_sold"),
            F.max("sold_at").alias("last_sale_at"),
        )
        .select(*STORE_SKU_KEY, "sale_date", "units_sold", "last_sale_at")
    )


def build_inventory_fact(
    inventory: DataFrame, daily_sales: DataFrame, stores: DataFrame, products: History
) -> DataFrame:
    """Build the daily stock movement fact, keyed to the store and the product version valid at the start of the day."""
    movement_df = with_store(stock_movement(inventory, daily_sales), stores)
    return with_product_version(
        movement_df, products, F.col("snapshot_date").cast("timestamp_ntz")
    ).select(
        _inventory_key().alias("inventory_key"),
        date_key("snapshot_date").alias("date_key"),
        "snapshot_date",
        "store_sk",
        "store_id",
        "store_region",
        "product_sk",
        "sku",
        "opening_qty",
        "units_sold",
        "closing_qty",
    )


def stock_movement(inventory: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Return the opening quantity, units sold and closing quantity for each staged stock count."""
    units_sold = F.coalesce("units_sold", F.lit(0))
    join_keys = ["snapshot_date", *STORE_SKU_KEY]
    return inventory.join(
        daily_sales.withColumnRenamed("sale_date", "snapshot_date"), join_keys, "left"
    ).select(
        *join_keys,
        F.col("opening_qty").cast(_QUANTITY_TYPE),
        units_sold.try_cast(_QUANTITY_TYPE).alias("units_sold"),
        (F.col("opening_qty") - units_sold)
        .try_cast(_QUANTITY_TYPE)
        .alias("closing_qty"),
    )


def latest_stock_counts(raw_inventory: DataFrame) -> DataFrame:
    """Return the latest raw stock count for each store and SKU, including its lineage columns."""
    return latest_per_key(
        raw_inventory.dropna(subset=["snapshot_date", *STORE_SKU_KEY]),
        STORE_SKU_KEY,
        ["snapshot_date", *LOAD_ORDER_COLUMNS],
    )


def live_stock(stock_counts: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Compute on-hand stock per store and SKU: the latest count minus units sold since the start of that day."""
    is_since_snapshot = F.col("sale_date") >= F.col("snapshot_date")
    return (
        stock_counts.join(daily_sales, STORE_SKU_KEY, "left")
        .groupBy(
            *STORE_SKU_KEY, F.col("snapshot_date").alias("stock_date"), "opening_qty"
        )
        .agg(
            coalesce_zero(F.sum(F.when(is_since_snapshot, F.col("units_sold")))).alias(
                "units_sold_since_open"
            ),
            F.max(F.when(is_since_snapshot, F.col("last_sale_at"))).alias(
                "last_sale_at"
            ),
        )
        .select(
            *STORE_SKU_KEY,
            "stock_date",
            "opening_qty",
            "units_sold_since_open",
            (F.col("opening_qty") - F.col("units_sold_since_open"))
            .cast(TOTAL_AMOUNT)
            .alias("on_hand"),
            "last_sale_at",
        )
    )

"""Share aggregated weekly sales with brand partners, limited to their own brands and excluding customer data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import literal_frame
from tillmart.functions.money import total
from tillmart.functions.times import week_start
from tillmart.plans.models import Models
from tillmart.storage.merge import insert_missing
from tillmart.storage.scratch import materialize
from tillmart.warehouse import Warehouse

PARTNER_BRANDS = "partner_brands"

STANDARD_BRANDS = (
    ("PARTNER_A", "Orvella"),
    ("PARTNER_B", "Tazmiro"),
    ("PARTNER_B", "Nimbrel"),
)


def assign_brands(
    warehouse: Warehouse, brands: Iterable[tuple[str, str]] = STANDARD_BRANDS
) -> DataFrame:
    """Insert any missing (partner, brand) pairs into the mapping table and return its contents."""
    table = warehouse.table(PARTNER_BRANDS)
    mapping_df = literal_frame(
        warehouse.spark, sorted(set(brands)), "partner string, brand string"
    )
    insert_missing(table, mapping_df, mapping_df.columns)
    return table.read()


def weekly_brand_sales(models: Models, mapping_df: DataFrame) -> DataFrame:
    """Aggregate weekly sales for each mapped partner's brands, using the product's brand at the time of sale."""
    products_df = models.product_dimension.select(
        "product_sk", "brand", "category"
    ).join(mapping_df.distinct(), "brand")
    market_cols = ("store_region", "sales_channel")
    return (
        models.sales(
            "product_sk",
            "sale_date",
            *market_cols,
            "transaction_id",
            "quantity",
            "net_amount"
        )
        .join(materialize(products_df), "product_sk")
        .groupBy(
            "partner",
            week_start("sale_date").alias("week_start"),
            "brand",
            "category",
            *market_cols
        )
        .agg(
            F.count_distinct("transaction_id").alias("baskets"),
            total("quantity").alias("units"),
            total("net_amount").alias("net_sales"),
        )
    )


def build_partner_share(
    partner: str, models: Models, mapping_df: DataFrame
) -> DataFrame:
    """Build the data share for one partner. The mapping is filtered first so that other brands cannot leak into it."""
    return weekly_brand_sales(
        models, mapping_df.where(F.col("partner") == partner)
    ).drop("partner")


def partner_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly sales shared with each brand partner."""
    return weekly_brand_sales(
        Models.open(spark, data_dir), assign_brands(Warehouse.scratch(spark))
    )

"""Customer-level features from store sales, online sales and marketing touchpoints."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import get_max_value
from tillmart.functions.keys import UNKNOWN_KEY
from tillmart.functions.money import coalesce_zero
from tillmart.functions.times import to_local_date, in_last_days
from tillmart.plans.dimensions import ONLINE
from tillmart.plans.models import Models
from tillmart.storage.scratch import materialize
from tillmart.warehouse import TableSpec, Warehouse

FEATURES = TableSpec("customer_features")

RECENT_DAYS = 30

_RECEIPT_DAY_KEYS = ("customer_id", "sales_channel", "transaction_id", "sale_date")


def _aggregate_receipts(sales: DataFrame) -> DataFrame:
    """Aggregate sales lines by customer, channel, receipt and day, excluding null dates and unknown customers."""
    return (
        sales.where(
            F.col("sale_date").isNotNull() & (F.col("customer_id") != UNKNOWN_KEY)
        )
        .groupBy(*_RECEIPT_DAY_KEYS)
        .agg(
            F.bool_or(F.col("quantity") > 0).alias("is_purchase"),
            F.count_if(F.col("quantity") < 0).alias("return_lines"),
            F.sum("net_amount").alias("net"),
            F.sum("margin_amount").alias("margin"),
        )
    )


def _compute_purchase_features(receipts: DataFrame, as_of: date | None) -> DataFrame:
    is_purchase = F.col("is_purchase")
    as_of_date = F.lit(as_of).cast("date")
    purchase_date = F.when(is_purchase, F.col("sale_date"))
    is_online_purchase = is_purchase & (F.col("sales_channel") == ONLINE)
    recent_net = F.when(
        in_last_days(F.col("sale_date"), RECENT_DAYS, as_of), F.col("net")
    )
    return receipts.groupBy("customer_id").agg(
        F.count_distinct(F.when(is_purchase, F.col("transaction_id"))).alias("baskets"),
        F.count_distinct(F.when(is_online_purchase, F.col("transaction_id"))).alias(
            "online_baskets"
        ),
        F.datediff(as_of_date, F.max(purchase_date)).alias("recency_days"),
        F.datediff(as_of_date, F.min(purchase_date)).alias("tenure_days"),
        F.sum("return_lines").alias("return_lines"),
        coalesce_zero(F.sum("net")).alias("net_sales"),
        coalesce_zero(F.sum("margin")).alias("margin"),
        coalesce_zero(F.sum(recent_net)).alias("net_last_30"),
    )


def build_customer_features(
    sales: DataFrame, touches: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build one feature row per customer or guest with sales, as of the latest sale date across all of them."""
    receipts = materialize(_aggregate_receipts(sales))
    as_of = get_max_value(receipts, "sale_date")
    features = _compute_purchase_features(receipts, as_of)
    recent_touches = touches.where(
        in_last_days(to_local_date("touched_at"), RECENT_DAYS, as_of)
    )
    return (
        features.join(
            recent_touches.groupBy("customer_id").agg(F.count("*").alias("touches")),
            "customer_id",
            "left",
        )
        .join(
            customers.where("is_current").select(
                "customer_id", "segment", "loyalty_tier"
            ),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            F.lit(as_of).cast("date").alias("as_of_date"),
            "segment",
            "loyalty_tier",
            *features.drop("customer_id").columns,
            coalesce_zero("touches", "bigint").alias("touches_last_30"),
        )
    )


def publish_features(models: Models, warehouse: Warehouse) -> DataFrame:
    """Overwrite the feature table."""
    sales = models.sales(*_RECEIPT_DAY_KEYS, "quantity", "net_amount", "margin_amount")
    return warehouse.publish(
        FEATURES, build_customer_features(sales, models.touches, models.buyers)
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table for churn and customer value models."""
    return publish_features(Models.open(spark, data_dir), Warehouse.scratch(spark))

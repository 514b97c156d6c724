"""Reports on promotions, marketing channels and ad platforms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.money import float_ratio, total
from tillmart.plans import staging
from tillmart.plans.models import Models


def promotion_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, discounts and net sales per promotion, with its advertised discount rate."""
    models = Models.open(spark, data_dir)
    sales_df = models.sales("promotion_sk", "discount_amount", "net_amount")
    totals_df = sales_df.groupBy("promotion_sk").agg(
        F.count("*").alias("lines"),
        total("discount_amount").alias("discounts"),
        total("net_amount").alias("net_sales"),
    )
    return models.promotion_dimension.join(totals_df, "promotion_sk", "right").drop(
        "promotion_sk"
    )


def channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count touchpoints and distinct customers per channel. Channels missing from the dimension have a null group."""
    models = Models.open(spark, data_dir)
    reach_df = models.touches.groupBy("channel_code").agg(
        F.count("*").alias("touches"),
        F.count_distinct("customer_id").alias("customers"),
    )
    joined_df = reach_df.join(models.channel_dimension, "channel_code", "left")
    return joined_df.select(
        "channel_code", "channel_group", "is_paid", "touches", "customers"
    )


def ad_platform_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through rate and cost per click by ad platform, as ratios of sums rather than means of ratios."""
    ad_performance_df = Models.open(spark, data_dir).staged(staging.AD_PERFORMANCE)
    return ad_performance_df.groupBy("platform").agg(
        total("spend").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        float_ratio(F.sum("clicks"), F.sum("impressions")).alias("click_through_rate"),
        float_ratio(F.sum("spend"), F.sum("clicks")).alias("cost_per_click"),
    )

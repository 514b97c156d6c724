"""Data clean room that lets a brand measure ad performance without access to individual-level data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.concurrency import run_concurrently
from tillmart.functions.money import coalesce_zero, rounded_ratio, total
from tillmart.functions.times import in_last_days
from tillmart.operators.lookups import lookup_join
from tillmart.plans.models import Models
from tillmart.sources.feeds import BRAND_EXPOSURE
from tillmart.sources.landing import open_landing_zone
from tillmart.sources.records import good_records
from tillmart.storage.scratch import materialize
from tillmart.warehouse import TableSpec, Warehouse

CLEANROOM_CUSTOMERS = TableSpec("cleanroom_customers")

JOIN_KEY = "email_sha256"
GROUPABLE_COLUMNS = ("creative", "segment", "country_code")
MIN_GROUP_SIZE = 50

BRAND = "Orvella"
SPEND_DAYS = 90


class PrivacyViolationError(PermissionError):
    """Raised when a clean room request could identify an individual."""


def _get_recent_sales(models: Models, *columns: str) -> DataFrame:
    sales_df, last_sale_date = run_concurrently(
        models.spark,
        lambda: models.sales("sale_date", *columns),
        lambda: models.last_sale_date,
    )
    return sales_df.where(
        in_last_days(F.col("sale_date"), SPEND_DAYS + 1, last_sale_date)
    )


def _get_hashed_buyers(models: Models) -> DataFrame:
    buyers_df = models.buyers.dropna(subset="email")
    return buyers_df.select(
        "customer_sk", F.sha2("email", 256).alias(JOIN_KEY), "segment", "country_code"
    )


def build_cleanroom_customers(models: Models, brand: str = BRAND) -> DataFrame:
    """Aggregate recent buyers by hashed email, with coarse attributes and their spend on the given brand."""
    sales_df = _get_recent_sales(models, "customer_sk", "product_sk", "net_amount")
    brand_products_df = models.product_dimension.where(F.col("brand") == brand)
    return (
        sales_df.join(
            brand_products_df.select("product_sk", F.lit(True).alias("is_brand")),
            "product_sk",
            "left",
        )
        .groupBy("customer_sk")
        .agg(
            F.sum(F.when(F.col("is_brand"), F.col("net_amount"))).alias("spend"),
            F.count("is_brand").alias("lines"),
        )
        .join(_get_hashed_buyers(models), "customer_sk")
        .groupBy(JOIN_KEY, "segment", "country_code")
        .agg(
            coalesce_zero(F.sum("spend")).alias("brand_spend"),
            (F.sum("lines") > 0).alias("bought_brand"),
        )
    )


def compute_overlap(
    customers: DataFrame,
    exposures: DataFrame,
    group_by: Sequence[str],
    min_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Count the exposed customers who bought the brand, per group. This is the only query partners may run.

    Groups with fewer than ``min_size`` customers are combined into one ``is_other`` row, which is suppressed if
    it is also too small. Grouping by the join key or any other column outside ``GROUPABLE_COLUMNS``, or setting
    ``min_size`` below ``MIN_GROUP_SIZE``, raises :class:`PrivacyViolationError`.
    """
    if forbidden_cols := set(group_by) - set(GROUPABLE_COLUMNS):
        raise PrivacyViolationError(
            f"these columns cannot be selected: {sorted(forbidden_cols)}"
        )
    if min_size < MIN_GROUP_SIZE:
        raise PrivacyViolationError(
            f"every row must stand for at least {MIN_GROUP_SIZE} people"
        )

    customer_count = F.count_distinct(JOIN_KEY)
    matched_df = materialize(customers.join(exposures.distinct(), JOIN_KEY)).withColumn(
        "group", F.struct(*group_by)
    )
    group_flags_df = matched_df.groupBy("group").agg(
        (customer_count < min_size).alias("is_other")
    )
    reported_group = F.when(~F.col("is_other"), F.col("group"))
    conversion_pct = rounded_ratio(
        100 * F.col("exposed_buyers"), F.col("exposed_customers"), 1, precision=4
    )
    return (
        lookup_join(matched_df, group_flags_df, ["group"])
        .select("is_other", reported_group.alias("group"), *customers.columns)
        .distinct()
        .groupBy("is_other", "group")
        .agg(
            customer_count.alias("exposed_customers"),
            F.count_distinct(F.when(F.col("bought_brand"), F.col(JOIN_KEY))).alias(
                "exposed_buyers"
            ),
            total("brand_spend").alias("brand_spend"),
        )
        .where(F.col("exposed_customers") >= min_size)
        .select(
            "is_other",
            "group.*",
            "exposed_customers",
            "exposed_buyers",
            conversion_pct.alias("conversion_pct"),
            "brand_spend",
        )
    )


def sample_audience(
    customers: DataFrame, fraction: float, creatives: Sequence[str], seed: int
) -> DataFrame:
    """Sample each customer with probability ``fraction`` and assign them a random creative.

    Both steps hash the seed and join key, so the result is independent of row order and partitioning.
    """

    def hash_to_uniform(salt: str) -> Column:
        digest = F.sha2(F.concat(F.lit(f"{seed}:{salt}:"), JOIN_KEY), 256)
        return F.conv(F.substring(digest, 1, 12), 16, 10).cast("double") / 16**12

    creative = F.get(
        F.lit(list(creatives)),
        (hash_to_uniform("creative") * len(creatives)).cast("int"),
    )
    return (
        customers.select(JOIN_KEY)
        .where(hash_to_uniform("chosen") < fraction)
        .distinct()
        .withColumn("creative", creative)
    )


def cleanroom_customers(
    spark: SparkSession, data_dir: str, brand: str = BRAND
) -> DataFrame:
    """Publish and return the retailer's clean room customer table for a brand."""
    return Warehouse.scratch(spark).publish(
        CLEANROOM_CUSTOMERS,
        build_cleanroom_customers(Models.open(spark, data_dir), brand),
    )


def cleanroom_overlap(
    spark: SparkSession, data_dir: str, brand: str = BRAND
) -> DataFrame:
    """Count exposed customers and buyers by creative and segment, using the brand's landed exposure files."""
    exposures_df = good_records(open_landing_zone(spark, data_dir), BRAND_EXPOSURE)
    return compute_overlap(
        build_cleanroom_customers(Models.open(spark, data_dir), brand),
        exposures_df,
        ["creative", "segment"],
    )


def cleanroom_audience_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return a deterministic 40% sample of clean room customers, split between two ad creatives."""
    models = Models.open(spark, data_dir)
    recent_buyers_df = (
        _get_recent_sales(models, "customer_sk").select("customer_sk").distinct()
    )
    population_df = _get_hashed_buyers(models).join(
        recent_buyers_df, "customer_sk", "left_semi"
    )
    return sample_audience(population_df, 0.4, ["video", "display"], seed)

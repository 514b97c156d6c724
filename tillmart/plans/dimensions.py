"""Conformed dimensions and the surrogate key lookups used to build facts."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import evaluate_once, union_all
from tillmart.functions.keys import UNKNOWN_KEY, hash_key, version_key
from tillmart.functions.times import min_valid_from, date_key, max_valid_to, week_start
from tillmart.functions.values import tidy_email
from tillmart.operators.history import unbounded_validity_columns, versions_from_changes
from tillmart.operators.lookups import lookup_join
from tillmart.operators.time_joins import History
from tillmart.plans import identity
from tillmart.plans.identity import (
    CRM,
    CUSTOMER_ID,
    GUEST,
    IDENTIFIER_COLUMNS,
    resolve_customer_id,
)
from tillmart.storage.scratch import materialize

UNKNOWN = "UNKNOWN"
ONLINE, PHYSICAL = "ONLINE", "PHYSICAL"

CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2027, 12, 31)

# Each region's weekend as ISO weekdays.
WEEKENDS = {"KE": (6, 7), "QA": (5, 6)}

# SCD Type 2 columns: a change in any of them creates a new version.
CUSTOMER_TRACKED_COLUMNS = ("city", "country_code", "segment", "loyalty_tier")
PRODUCT_TRACKED_COLUMNS = (
    "product_name",
    "category",
    "subcategory",
    "brand",
    "unit_cost",
    "list_price",
)

# Contact columns are SCD Type 1: every version shows the customer's latest values.
_CONTACT_COLUMNS = (
    "loyalty_id",
    "email",
    "phone",
    "first_name",
    "last_name",
    "birth_date",
)
_VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


def _append_member(dimension: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Append one row with the given values to the dimension. Unspecified columns are null."""
    columns = [
        F.lit(values.get(name)).cast(dtype).alias(name)
        for name, dtype in dimension.dtypes
    ]
    return dimension.union(
        dimension.sparkSession.range(1, numPartitions=1).select(*columns)
    )


def customer_versions(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each CRM customer's location, segment and loyalty tier."""
    tracked_df = changes.select("customer_id", "updated_at", *CUSTOMER_TRACKED_COLUMNS)
    versions = versions_from_changes(
        tracked_df, "customer_id", "updated_at", CUSTOMER_TRACKED_COLUMNS
    )
    surrogate_key = version_key("customer_id", F.col("valid_from"))
    return versions.select(
        surrogate_key.alias("customer_sk"),
        "customer_id",
        *CUSTOMER_TRACKED_COLUMNS,
        *_VALIDITY_COLUMNS,
    )


def customer_dimension(
    versions: DataFrame, current_customers: DataFrame, identity_map: DataFrame
) -> DataFrame:
    """Build the customer dimension: CRM versions with the latest contact details, guests and the unknown member."""
    contacts = current_customers.select(
        "customer_id", *_CONTACT_COLUMNS, "marketing_consent"
    )
    crm_customers = lookup_join(versions, contacts, ["customer_id"]).withColumn(
        "customer_source", F.lit(CRM)
    )
    non_crm_defaults = {
        "marketing_consent": F.lit(False),
        **unbounded_validity_columns(),
    }
    guests = (
        identity_map.where(F.col("customer_source") == GUEST)
        .groupBy("customer_id", "customer_source")
        .agg(F.min("identifier_value").alias("email"))
        .withColumns(
            {"customer_sk": _guest_key(), "segment": F.lit(GUEST), **non_crm_defaults}
        )
    )
    known_customers = union_all([crm_customers, guests]).select(
        "customer_sk",
        "customer_id",
        "customer_source",
        *_CONTACT_COLUMNS,
        *CUSTOMER_TRACKED_COLUMNS,
        "marketing_consent",
        *_VALIDITY_COLUMNS,
    )
    unknown_member = {
        "customer_sk": UNKNOWN_KEY,
        "customer_id": UNKNOWN_KEY,
        "customer_source": UNKNOWN,
        "segment": UNKNOWN,
    }
    return _append_member(known_customers, unknown_member | non_crm_defaults)


def _guest_key() -> Column:
    return version_key("customer_id", min_valid_from())


def customer_keys(customers: History, raw_orders: DataFrame) -> DataFrame:
    """Return every ``customer_sk`` that a sale can reference, without building the dimension."""
    emails = raw_orders.select(tidy_email("customer_email").alias("customer_email"))
    guests = identity.build_identity_map(customers.versions, emails).where(
        F.col("customer_source") == GUEST
    )
    known_keys = union_all(
        [
            customers.versions.select("customer_sk"),
            guests.select(_guest_key().alias("customer_sk")),
        ]
    )
    return _append_member(known_keys, {"customer_sk": UNKNOWN_KEY})


def product_dimension(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product dimension, so that margins use the cost valid at the time of sale."""
    versions = versions_from_changes(
        changes, "sku", "updated_at", PRODUCT_TRACKED_COLUMNS
    ).select(
        version_key("sku", F.col("valid_from")).alias("product_sk"),
        "sku",
        *PRODUCT_TRACKED_COLUMNS,
        *_VALIDITY_COLUMNS,
    )
    unknown_member = {
        "product_sk": UNKNOWN_KEY,
        "product_name": "Unknown product",
        "unit_cost": 0,
        "list_price": 0,
    }
    unknown_labels = dict.fromkeys(("sku", "category", "subcategory", "brand"), UNKNOWN)
    return _append_member(
        versions, unknown_member | unknown_labels | unbounded_validity_columns()
    )


def current_products(products: DataFrame) -> DataFrame:
    """Return one row per SKU in the product dimension, with its current name and brand."""
    is_known = F.col("product_sk") != UNKNOWN_KEY
    current_attributes = F.max(F.struct(is_known, "product_name", "brand")).alias(
        "present"
    )
    per_sku_df = products.where("is_current").groupBy("sku").agg(current_attributes)
    return per_sku_df.select("sku", "present.product_name", "present.brand")


def store_dimension(stores: DataFrame) -> DataFrame:
    """Build the store dimension from each store's latest master record, plus a member for the online shop."""
    physical_stores = stores.where(F.col("store_id") != ONLINE).select(
        "store_id",
        "store_name",
        "city",
        "country_code",
        "region",
        "opened_date",
        "size_sqm",
        F.lit(PHYSICAL).alias("store_type"),
    )
    all_stores = _append_member(
        physical_stores,
        {"store_id": ONLINE, "store_name": "Online shop", "store_type": ONLINE},
    )
    return all_stores.select(hash_key("store_id").alias("store_sk"), "*")


def paid_channel(platform: Column) -> Column:
    """Map an ad platform to its marketing channel."""
    return F.when(platform == "google", "paid_search").otherwise("paid_social")


def campaign_dimension(ad_performance: DataFrame) -> DataFrame:
    """Build the campaign dimension with each campaign's latest name and platform and its first and last active dates."""
    campaigns = (
        ad_performance.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.max(F.struct("ad_date", "ad_id", "campaign_name", "platform")).alias(
                "latest"
            ),
            F.min("ad_date").alias("first_seen_date"),
        )
        .select(
            hash_key("campaign_id").alias("campaign_sk"),
            "campaign_id",
            "latest.campaign_name",
            "latest.platform",
            paid_channel(F.col("latest.platform")).alias("channel_code"),
            "first_seen_date",
            F.col("latest.ad_date").alias("last_seen_date"),
        )
    )
    unknown_member = {
        "campaign_sk": UNKNOWN_KEY,
        "campaign_id": UNKNOWN,
        "campaign_name": "Unknown / non-paid campaign",
    }
    return _append_member(campaigns, unknown_member)


def channel_dimension(channels: DataFrame) -> DataFrame:
    """Build the marketing channel dimension by adding a surrogate key."""
    return channels.select(hash_key("channel_code").alias("channel_sk"), "*")


def promotion_dimension(promotions: DataFrame) -> DataFrame:
    """Build the promotion dimension by adding a surrogate key."""
    return promotions.select(hash_key("promo_code").alias("promotion_sk"), "*")


def is_weekend(day: Column, region: str) -> Column:
    """Return whether a date falls on the region's weekend."""
    return (F.weekday(day) + 1).isin(*WEEKENDS[region])


def build_calendar(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension: one row per day, with its ISO week and a weekend flag for each region."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    return days.select(
        date_key(day).alias("date_key"),
        day.alias("date_day"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.monthname(day).alias("month_name"),
        F.weekofyear(day).alias("iso_week"),
        week_start(day).alias("week_start"),
        F.trunc(day, "month").alias("month_start"),
        (F.weekday(day) + 1).alias("day_of_week_iso"),
        F.dayname(day).alias("day_name"),
        *[
            is_weekend(day, region).alias(f"is_weekend_{region.lower()}")
            for region in WEEKENDS
        ],
    )


def with_store(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``store_sk`` and ``store_region``. Both are null for stores missing from the dimension."""
    return lookup_join(
        rows,
        stores.select("store_id", "store_sk", F.col("region").alias("store_region")),
        ["store_id"],
    )


def with_tier(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the ``loyalty_tier`` of the customer version that each sale references.

    About half of all sales reference the unknown member, which has no tier. To avoid skew, their join key is salted
    with a hash of the transaction id, so they match no version and are spread across all tasks.
    """
    salt = F.when(
        F.col("customer_sk") == UNKNOWN_KEY, F.hash("transaction_id")
    ).otherwise(0)
    tiers = customers.select(
        "customer_sk", "loyalty_tier", evaluate_once(F.lit(0)).alias("_receipt")
    )
    return lookup_join(
        sales.withColumn("_receipt", salt), tiers, ["customer_sk", "_receipt"]
    ).drop("_receipt")


def product_history(products: DataFrame) -> History:
    """Build a point-in-time lookup of product surrogate keys and costs, excluding the unknown member."""
    known_products = products.where(F.col("product_sk") != UNKNOWN_KEY)
    return History(
        known_products.select(
            "sku", "product_sk", "unit_cost", "valid_from", "valid_to"
        ),
        ["sku"],
    )


def with_product_version(rows: DataFrame, products: History, time: Column) -> DataFrame:
    """Add the ``product_sk`` and ``unit_cost`` valid at ``time``. Unmatched rows get the unknown member's key."""
    return products.look_up(rows, time).fillna({"product_sk": UNKNOWN_KEY})


def customer_history(versions: DataFrame, identities: DataFrame) -> History:
    """Build a lookup keyed by loyalty id or email, so facts resolve the customer and its version in a single join."""
    cards_and_emails = identities.where(F.col("identifier_type") != CUSTOMER_ID)
    joined_df = versions.join(cards_and_emails, "customer_id")
    materialized_df = materialize(
        joined_df.select(
            *IDENTIFIER_COLUMNS, "customer_id", "customer_sk", "valid_from", "valid_to"
        )
    )
    return History(materialized_df, IDENTIFIER_COLUMNS)


def with_customer_version(
    rows: DataFrame, customers: History, time: Column
) -> DataFrame:
    """Replace the identifier columns with the resolved ``customer_id`` and the ``customer_sk`` valid at ``time``.

    Rows with a null or out-of-range timestamp still resolve to a customer, but get the unknown member's key.
    """
    has_valid_time = (min_valid_from() <= time) & (time < max_valid_to())
    joined_df = customers.look_up(
        rows, F.when(has_valid_time, time).otherwise(min_valid_from())
    )
    return (
        joined_df.withColumn("customer_id", resolve_customer_id())
        .withColumn(
            "customer_sk",
            F.when(has_valid_time, F.coalesce("customer_sk", _guest_key())),
        )
        .fillna({"customer_sk": UNKNOWN_KEY})
        .drop(*IDENTIFIER_COLUMNS)
    )

"""Publish the customer identity map and the dimension tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.concurrency import run_concurrently
from tillmart.functions.keys import UNKNOWN_KEY
from tillmart.functions.times import to_local_date
from tillmart.marts.staging import publish_view
from tillmart.plans import dimensions, identity, staging
from tillmart.plans.models import Models
from tillmart.quality.checks import (
    WARN,
    RowCheck,
    accepted,
    one_current_row,
    primary_key,
    unique_non_null_key,
)
from tillmart.sources.feeds import REGIONS
from tillmart.sources.raw import RawTables
from tillmart.storage.scratch import materialize
from tillmart.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

IDENTITY_MAP = TableSpec(
    "customer_identity_map",
    personal={"identifier_value": "identifier"},
    tests=(
        unique_non_null_key(*identity.IDENTIFIER_COLUMNS),
        accepted("customer_source", (identity.CRM, identity.GUEST)),
    ),
)
CONTESTED_IDENTIFIERS = TableSpec(
    "contested_identifiers", personal=IDENTITY_MAP.personal
)
CUSTOMERS = TableSpec(
    "customer_dimension",
    columns={
        "customer_sk": "string",
        "customer_id": "string",
        "customer_source": "string",
        "loyalty_id": "string",
        "email": "string",
        "phone": "string",
        "first_name": "string",
        "last_name": "string",
        "birth_date": "date",
        "city": "string",
        "country_code": "string",
        "segment": "string",
        "loyalty_tier": "string",
        "marketing_consent": "boolean",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    personal=staging.CUSTOMER_CHANGES.personal,
    checks=(
        *primary_key("customer_sk"),
        one_current_row("customer_id", where=f"customer_sk <> '{UNKNOWN_KEY}'"),
    ),
    tests=(
        unique_non_null_key("customer_sk"),
        accepted("customer_source", (identity.CRM, identity.GUEST, dimensions.UNKNOWN)),
    ),
)
PRODUCTS = TableSpec(
    "product_dimension",
    checks=(
        *primary_key("product_sk"),
        one_current_row("sku", where=f"product_sk <> '{UNKNOWN_KEY}'"),
        RowCheck(
            "list_price",
            "positive",
            f"list_price > 0 OR product_sk = '{UNKNOWN_KEY}'",
            severity=WARN,
        ),
    ),
    tests=(unique_non_null_key("product_sk"),),
)
STORES = TableSpec(
    "store_dimension",
    checks=(
        *primary_key("store_sk"),
        *primary_key("store_id"),
        accepted("region", REGIONS, WARN),
    ),
    tests=(unique_non_null_key("store_id"),),
)
CAMPAIGNS = TableSpec(
    "campaign_dimension",
    checks=primary_key("campaign_sk"),
    tests=(unique_non_null_key("campaign_sk"),),
)
CHANNELS = TableSpec("channel_dimension", tests=(unique_non_null_key("channel_code"),))
PROMOTIONS = TableSpec(
    "promotion_dimension", tests=(unique_non_null_key("promo_code"),)
)
CALENDAR = TableSpec("date_dimension", tests=(unique_non_null_key("date_key"),))
DIMENSIONS = (
    IDENTITY_MAP,
    CUSTOMERS,
    PRODUCTS,
    STORES,
    CAMPAIGNS,
    CHANNELS,
    PROMOTIONS,
    CALENDAR,
)
SALES_OUTSIDE_CALENDAR = TableSpec("sales_outside_calendar")


def publish_model(spec: TableSpec, models: Models, warehouse: Warehouse) -> DataFrame:
    """Publish the model named ``spec.name`` and register the published table for use by downstream models."""
    return models.adopt(spec.name, warehouse.publish(spec, getattr(models, spec.name)))


def publish_identity_map(models: Models, warehouse: Warehouse) -> DataFrame:
    """Publish the identity map and a separate table of identifiers shared by multiple customers."""
    shared_identifiers = models.crm_identities.where(F.col("claimants") > 1)
    return run_concurrently(
        models.spark,
        lambda: publish_model(IDENTITY_MAP, models, warehouse),
        lambda: warehouse.publish(CONTESTED_IDENTIFIERS, shared_identifiers),
    )[0]


def publish_dimensions(models: Models, warehouse: Warehouse) -> None:
    """Publish the identity map and all dimensions. Existing seed tables are not overwritten."""
    spark = models.spark

    def publish_if_missing(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        return (
            models.adopt(spec.name, table.read())
            if table.exists
            else publish_model(spec, models, warehouse)
        )

    def publish_customers() -> None:
        publish_identity_map(models, warehouse)
        publish_model(CUSTOMERS, models, warehouse)

    run_concurrently(
        spark,
        publish_customers,
        lambda: publish_model(PRODUCTS, models, warehouse),
        lambda: publish_model(STORES, models, warehouse),
        lambda: publish_model(CAMPAIGNS, models, warehouse),
        lambda: publish_if_missing(CHANNELS),
        lambda: publish_if_missing(PROMOTIONS),
        lambda: warehouse.publish(CALENDAR, dimensions.build_calendar(spark)),
    )


def models_with_published_dimensions(raw: RawTables, warehouse: Warehouse) -> Models:
    """Return models that read dimensions from the warehouse and recompute facts from the raw tables."""
    models = Models(raw)
    for spec in DIMENSIONS:
        models.adopt(spec.name, warehouse.table(spec).read())
    return models


def customer_identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer ID, loyalty card and email address to a single customer or guest."""
    return publish_identity_map(
        Models.from_raw(spark, data_dir), Warehouse.scratch(spark)
    )


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with SCD Type 2 segment, tier and location, latest contact details, and guests."""
    return publish_model(
        CUSTOMERS, Models.from_raw(spark, data_dir), Warehouse.scratch(spark)
    )


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with the full history of names, categories, costs and prices."""
    changes = publish_view(staging.PRODUCT_CHANGES, RawTables(spark, data_dir))
    return Warehouse.scratch(spark).publish(
        PRODUCTS, dimensions.product_dimension(changes)
    )


def store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension from each store's latest master record, plus the online store."""
    return publish_model(
        STORES, Models.from_raw(spark, data_dir), Warehouse.scratch(spark)
    )


def campaign_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign dimension with each paid campaign's latest names, channel, and first and last active dates."""
    return publish_model(
        CAMPAIGNS, Models.from_raw(spark, data_dir), Warehouse.scratch(spark)
    )


def calendar_coverage(raw_lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the calendar and count raw sales lines per day. Out-of-range dates are written to a separate table."""
    calendar = warehouse.publish(CALENDAR, dimensions.build_calendar(warehouse.spark))
    dated_lines = raw_lines.where(F.col("sold_at").isNotNull())
    daily_counts = materialize(
        dated_lines.groupBy(to_local_date("sold_at").alias("date_day")).agg(
            F.count("*").alias("raw_lines")
        )
    )
    if not warehouse.publish(
        SALES_OUTSIDE_CALENDAR, daily_counts.join(calendar, "date_day", "left_anti")
    ).isEmpty():
        log.warning(
            "some sales are dated outside the calendar; see %s",
            SALES_OUTSIDE_CALENDAR.name,
        )
    return (
        calendar.join(daily_counts, "date_day", "left")
        .select(*calendar.columns, "raw_lines")
        .fillna({"raw_lines": 0})
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with regional weekends and the number of store sales lines per day."""
    return calendar_coverage(
        RawTables(spark, data_dir)["pos_sales_lines"], Warehouse.scratch(spark)
    )

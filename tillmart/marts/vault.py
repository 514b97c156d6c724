"""An insert-only data vault: customer and product hubs, a profile satellite and a sales link.

Loads insert new records and never update or delete, so the vault is a complete audit trail. Hash keys
are stored as 16 bytes and displayed as hex.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.concurrency import run_concurrently
from tillmart.defaults import RUN_TIME
from tillmart.functions.keys import hash_key, receipt_day
from tillmart.operators.dedupe import latest_per_key
from tillmart.operators.history import comparison_key
from tillmart.operators.lookups import lookup_join
from tillmart.plans import identity, staging
from tillmart.plans.models import Models
from tillmart.sources import feeds
from tillmart.storage.merge import insert_missing
from tillmart.storage.scratch import materialize
from tillmart.storage.table import Table
from tillmart.warehouse import TableSpec, Warehouse

CUSTOMER_HUB = TableSpec("hub_customer", key=("customer_hk",))
PRODUCT_HUB = TableSpec("hub_product", key=("product_hk",))
PROFILE_SATELLITE = TableSpec("sat_customer_profile", key=("customer_hk", "load_dts"))
SALES_LINK = TableSpec(
    "link_sale_line", key=("receipt_day", "sale_line_hk"), day_column="receipt_day"
)
# Hash keys of the loyalty cards whose sales lines have been loaded into the link.
LINKED_CARDS = "linked_cards"

_PROFILE_COLUMNS = ("segment", "loyalty_tier", "city", "country_code")


def _binary_hash_key(alias: str, *columns: str) -> Column:
    return F.unhex(hash_key(*columns)).alias(alias)


def _unlinked_lines(models: Models, linked_cards: Table, cards: DataFrame) -> DataFrame:
    """Return staged lines that may be missing from the link: recent loads and lines with a newly known loyalty card."""
    source = staging.POS_LINES.source
    if not (recent := models.raw.loaded_since(source, linked_cards.mark(source))):
        return models.staged(staging.POS_LINES)
    lines = staging.POS_LINES(recent)
    new_cards = materialize(cards.subtract(linked_cards.read()))
    if not new_cards.isEmpty():
        has_new_card = (
            F.unhex(hash_key("loyalty_id")).isin(new_cards)
            & F.col("loyalty_id").isNotNull()
        )
        lines = lines.unionByName(
            staging.POS_LINES.matching(models.raw[source], has_new_card)
        ).distinct()
    return materialize(lines)


def load_vault(models: Models, warehouse: Warehouse, loaded_at: datetime) -> None:
    """Insert the customers, products, profiles and sales lines that are not yet in the vault."""
    customer_key = _binary_hash_key("customer_hk", "customer_id")
    product_key = _binary_hash_key("product_hk", "sku")
    changes = models.customer_changes
    customers = (
        changes.select("customer_id").distinct().select(customer_key, "customer_id")
    )
    products = (
        models.raw[feeds.ERP_PRODUCTS.table]
        .select("sku")
        .dropna()
        .distinct()
        .select(product_key, "sku")
    )

    hash_diff = F.unhex(
        F.md5(
            F.array_join(
                comparison_key([F.col(name) for name in _PROFILE_COLUMNS]), "|"
            )
        )
    )
    profiles = changes.select(
        customer_key,
        F.col("updated_at").alias("load_dts"),
        hash_diff.alias("hash_diff"),
        *_PROFILE_COLUMNS,
    )

    linked_cards = warehouse.table(LINKED_CARDS)
    is_card = F.col("identifier_type") == identity.LOYALTY_ID
    cards = models.crm_identities.where(is_card).select(
        _binary_hash_key("card_hk", "identifier_value")
    )
    lines = _unlinked_lines(models, linked_cards, cards).select(
        "*", *identity.identifier(identity.LOYALTY_ID, "loyalty_id")
    )
    sales = lookup_join(
        lines, models.crm_identities, identity.IDENTIFIER_COLUMNS, "inner"
    ).select(
        _binary_hash_key("sale_line_hk", "transaction_id", "line_no"),
        customer_key,
        product_key,
        "transaction_id",
        "line_no",
    )
    sales = sales.withColumn("receipt_day", receipt_day("transaction_id"))

    def insert(spec: TableSpec, df: DataFrame, source: feeds.Feed) -> None:
        with_metadata = df.withColumns(
            {"_loaded_at": F.lit(loaded_at), "record_source": F.lit(source.name)}
        )
        insert_missing(warehouse.table(spec), with_metadata, spec.key)

    run_concurrently(
        models.spark,
        partial(insert, CUSTOMER_HUB, customers, feeds.CRM_CUSTOMERS),
        partial(insert, PRODUCT_HUB, products, feeds.ERP_PRODUCTS),
        partial(insert, PROFILE_SATELLITE, profiles, feeds.CRM_CUSTOMERS),
        partial(insert, SALES_LINK, sales, feeds.POS_SALES),
    )
    linked_cards.overwrite(
        cards, {feeds.POS_SALES.table: models.raw.progress(feeds.POS_SALES.table)}
    )


def sales_with_current_profiles(warehouse: Warehouse) -> DataFrame:
    """Join each row of the sales link to its customer's latest satellite row."""
    latest_profiles = latest_per_key(
        warehouse.table(PROFILE_SATELLITE).read(), ["customer_hk"], ["load_dts"]
    )
    customers = (
        warehouse.table(CUSTOMER_HUB)
        .read()
        .select("customer_hk", "customer_id")
        .join(latest_profiles, "customer_hk")
    )

    def as_hex(column: str) -> Column:
        return F.lower(F.hex(column)).alias(column)

    return lookup_join(
        warehouse.table(SALES_LINK).read(), customers, ["customer_hk"]
    ).select(
        *map(as_hex, ("sale_line_hk", "customer_hk", "product_hk")),
        "transaction_id",
        "line_no",
        "customer_id",
        "segment",
        "loyalty_tier",
        as_hex("hash_diff"),
        "load_dts",
    )


def vault_load(spark: SparkSession, data_dir: str, num_loads: int = 2) -> DataFrame:
    """Run the idempotent vault load ``num_loads`` times and return loyalty card sales with current profiles."""
    models = Models.from_raw(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for _ in range(num_loads):
        load_vault(models, warehouse, RUN_TIME)
    return sales_with_current_profiles(warehouse)

"""The warehouse model graph, exposing each staged table, dimension and fact as an attribute."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import cached_property, partial, wraps
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.concurrency import run_concurrently
from tillmart.frames import get_max_value, union_all
from tillmart.operators.time_joins import History, SplitHistory
from tillmart.plans import dimensions, identity, inventory, sales, staging, touches
from tillmart.plans.touches import ATTRIBUTION_WINDOW
from tillmart.sources import seeds
from tillmart.sources.raw import RawTables
from tillmart.storage.scratch import materialize
from tillmart.warehouse import Warehouse


def _shared(build: Callable[["Models"], object]) -> cached_property:
    """Wrap a builder in a thread-safe cached property, so the model is built once even by concurrent steps."""
    name = build.__name__

    @wraps(build)
    def build_once(models: "Models") -> object:
        with models._locks.setdefault(name, Lock()):
            cache = vars(models)
            return (
                cache[name] if name in cache else cache.setdefault(name, build(models))
            )

    return cached_property(build_once)


def _mart(build: Callable[["Models"], DataFrame]) -> cached_property:
    """Define a cached model that reads the published table of the same name, or is built if there is none."""

    @wraps(build)
    def read_or_build(models: "Models") -> DataFrame:
        return models.published(build.__name__) or build(models)

    return _shared(read_or_build)


class Models:
    """Warehouse models over a set of raw tables. Each is built lazily, and frequently used ones are materialized."""

    def __init__(self, raw: RawTables, marts: Warehouse | None = None):
        self.spark = raw.spark
        self.raw = raw
        self._marts = marts
        self._adopted: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    @classmethod
    def from_raw(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create models computed entirely from the raw tables in ``data_dir``, for jobs that build marts."""
        return cls(RawTables(spark, data_dir))

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create models for readers, using the marts published in ``data_dir`` and computing the rest."""
        return cls(RawTables(spark, data_dir), Warehouse(spark, data_dir))

    def published(self, name: str) -> DataFrame | None:
        """Return a published mart, or None if there is none. Once read, later calls return the same version."""
        if name not in self._adopted and self._marts and self._marts.table(name).exists:
            self._adopted[name] = self._marts.table(name).read()
        return self._adopted.get(name)

    def adopt(self, name: str, published_df: DataFrame) -> DataFrame:
        """Register a newly published mart for downstream models to read, and return it."""
        self._adopted[name] = published_df
        vars(self).pop(name, None)
        return published_df

    def staged(self, model: staging.Staging) -> DataFrame:
        """Apply a staging model to its raw source table."""
        return model(self.raw[model.source])

    @_shared
    def pos_lines(self) -> DataFrame:
        """The staged POS lines, with duplicate keys detected once for all downstream models."""
        return staging.POS_LINES.sieved(self.raw[staging.POS_LINES.source])

    @_shared
    def customer_changes(self) -> DataFrame:
        """The staged CRM records, parsed once for all downstream models."""
        return materialize(self.staged(staging.CUSTOMER_CHANGES))

    @_shared
    def reviews(self) -> DataFrame:
        """The staged product reviews, parsed once for both training and scoring."""
        return materialize(self.staged(staging.REVIEWS))

    @_shared
    def current_customers(self) -> DataFrame:
        """The latest state of each CRM customer."""
        return staging.current_customers(self.customer_changes)

    @_shared
    def crm_identities(self) -> DataFrame:
        """The mapping from each CRM identifier to its customer."""
        if published_df := self.published("customer_identity_map"):
            return published_df.where(F.col("customer_source") == identity.CRM)
        return materialize(identity.crm_identities(self.current_customers))

    @_shared
    def customer_versions(self) -> DataFrame:
        """The SCD Type 2 part of the customer dimension."""
        if published_df := self.published("customer_dimension"):
            return published_df.where(F.col("customer_source") == identity.CRM)
        return dimensions.customer_versions(self.customer_changes)

    @_shared
    def customer_history(self) -> History:
        """The point-in-time lookup of customer versions by loyalty id or email."""
        return dimensions.customer_history(self.customer_versions, self.crm_identities)

    @_mart
    def customer_identity_map(self) -> DataFrame:
        """The mapping from every observed identifier to its CRM customer or guest."""
        email_sources = self.staged(staging.ORDER_LINES), self.staged(
            staging.WEB_EVENTS
        )
        return identity.build_identity_map(self.crm_identities, *email_sources)

    @_mart
    def customer_dimension(self) -> DataFrame:
        """All customers, guests and the unknown member."""
        return dimensions.customer_dimension(
            self.customer_versions, self.current_customers, self.customer_identity_map
        )

    @_shared
    def buyers(self) -> DataFrame:
        """The customer dimension rows that sales can reference. Avoids scanning the clickstream for guests."""
        if published_df := self.published("customer_dimension"):
            return published_df
        identities = identity.build_identity_map(
            self.crm_identities, self.staged(staging.ORDER_LINES)
        )
        return dimensions.customer_dimension(
            self.customer_versions, self.current_customers, identities
        )

    @_mart
    def product_dimension(self) -> DataFrame:
        """All product versions and the unknown member."""
        return materialize(
            dimensions.product_dimension(self.staged(staging.PRODUCT_CHANGES))
        )

    @_shared
    def product_history(self) -> History:
        """The point-in-time lookup of product versions by SKU."""
        return dimensions.product_history(self.product_dimension)

    @_shared
    def product_lookup(self) -> SplitHistory:
        """The product history with best-selling SKUs broadcast, so that most sales lines join without a shuffle."""
        return SplitHistory(self.product_history, self.raw[staging.POS_LINES.source])

    @_mart
    def store_dimension(self) -> DataFrame:
        """All physical stores and the online shop."""
        return dimensions.store_dimension(self.staged(staging.STORES))

    @_mart
    def campaign_dimension(self) -> DataFrame:
        """All paid campaigns and the unknown member."""
        return dimensions.campaign_dimension(self.staged(staging.AD_PERFORMANCE))

    @_mart
    def channel_dimension(self) -> DataFrame:
        """The marketing channels."""
        return dimensions.channel_dimension(seeds.CHANNELS.read(self.spark))

    @_mart
    def promotion_dimension(self) -> DataFrame:
        """All promotions and the "no promotion" member."""
        return dimensions.promotion_dimension(seeds.PROMOTIONS.read(self.spark))

    @_shared
    def sales_lines(self) -> DataFrame:
        """The union of store and online sales lines, before dimension lookups."""
        return sales.union_sales_channels(
            self.pos_lines, self.staged(staging.ORDER_LINES)
        )

    def sales(self, *columns: str) -> DataFrame:
        """Return the given columns of the sales fact, or all columns if none are given."""
        if published_df := self.published("sales_fact"):
            return published_df.select(*columns or sales.FACT_COLUMNS)
        return self.fact_of(self.sales_lines, *columns)

    def store_sales(self, *columns: str) -> DataFrame:
        """Return the given columns of the sales fact for in-store sales only."""
        if published_df := self.published("sales_fact"):
            return published_df.where(F.col("sales_channel") == sales.STORE).select(
                *columns
            )
        return self.fact_of(sales.conform_store_lines(self.pos_lines), *columns)

    def fact_of(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Build fact rows from sales lines. Only the dimensions needed for ``columns`` are built and joined."""
        columns = columns or tuple(sales.FACT_COLUMNS)

        def is_any_requested(*names: str) -> bool:
            return not set(names).isdisjoint(columns)

        needs_product = is_any_requested("product_sk", "cost_amount", "margin_amount")
        if needs_product and is_any_requested("customer_id", "customer_sk"):
            run_concurrently(
                self.spark,
                lambda: self.product_lookup,
                lambda: (
                    self.customer_history
                    if is_any_requested("customer_sk")
                    else self.crm_identities
                ),
            )

        def with_customer(df: DataFrame) -> DataFrame:
            if is_any_requested("customer_sk"):
                look_up_customer = partial(
                    dimensions.with_customer_version,
                    customers=self.customer_history,
                    time=F.col("sold_at"),
                )
                return sales.with_customer(df, look_up_customer)
            if is_any_requested("customer_id"):
                return sales.with_customer(
                    df, partial(identity.resolve_customers, known=self.crm_identities)
                )
            return df

        if needs_product:
            splits = self.product_lookup.deal(lines)
            fact_df = union_all(
                sales.with_margin(with_customer(df), products)
                for df, products in splits
            )
        else:
            fact_df = with_customer(lines)
        if is_any_requested("store_sk", "store_region"):
            fact_df = sales.with_region(fact_df, self.store_dimension)
        if is_any_requested("promotion_sk"):
            fact_df = sales.with_promotion(fact_df, self.promotion_dimension)
        return sales.with_measures(fact_df).select(*columns)

    @_shared
    def last_sale_date(self) -> date | None:
        """The latest ``sale_date`` in the sales fact."""
        return get_max_value(self.sales("sale_date"), "sale_date")

    @_shared
    def daily_units(self) -> DataFrame:
        """Units sold per store, SKU and day."""
        return inventory.daily_units(
            self.store_sales("store_id", "sku", "sold_at", "quantity")
        )

    @_shared
    def stock_movement(self) -> DataFrame:
        """The inventory fact's measures, without requiring dimension key lookups."""
        if published_df := self.published("inventory_daily_fact"):
            return published_df
        return inventory.stock_movement(
            self.staged(staging.INVENTORY), self.daily_units
        )

    @_mart
    def live_stock(self) -> DataFrame:
        """Current on-hand stock per store and SKU."""
        return inventory.live_stock(
            inventory.latest_stock_counts(self.raw["erp_inventory"]), self.daily_units
        )

    @_mart
    def ad_performance_fact(self) -> DataFrame:
        """Spend, impressions and clicks per ad and day."""
        ad_performance = self.staged(staging.AD_PERFORMANCE)
        return touches.ad_performance_fact(
            ad_performance, self.campaign_dimension, self.channel_dimension
        )

    @_shared
    def touches(self) -> DataFrame:
        """The touchpoint fact's rows, without requiring dimension key lookups."""
        if published_df := self.published("touchpoint_fact"):
            return published_df
        identified_touches = touches.identified_touches(self.staged(staging.WEB_EVENTS))
        return identity.resolve_customers(identified_touches, self.crm_identities)

    @_mart
    def touchpoint_fact(self) -> DataFrame:
        """Marketing touchpoints of identified visitors."""
        return self.keyed_touches(
            touches.identified_touches(self.staged(staging.WEB_EVENTS))
        )

    def keyed_touches(self, identified_touches: DataFrame) -> DataFrame:
        """Build touchpoint fact rows by adding dimension keys to identified touchpoints."""
        lookups = self.customer_history, self.campaign_dimension, self.channel_dimension
        return touches.touchpoint_fact(identified_touches, *lookups)

    @_shared
    def paying_orders(self) -> DataFrame:
        """The online orders that generated revenue."""
        lines = sales.conform_online_lines(self.staged(staging.ORDER_LINES))
        return materialize(touches.paying_orders(lines, self.crm_identities))

    def order_touches(self, window: timedelta = ATTRIBUTION_WINDOW) -> DataFrame:
        """Join each paying order to the touchpoints in the attribution window before it."""
        return touches.order_touches(self.paying_orders, self.touches, window)

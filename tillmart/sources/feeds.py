"""Source system feed definitions, with their schemas and accepted values."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from tillmart.frames import ColumnTypes

# Lineage metadata recorded for each raw row.
LINEAGE_COLUMNS = {
    "_file_name": "string",
    "_file_row_number": "bigint",
    "_loaded_at": "timestamp",
}

# Sort order for deduplication: the row that sorts last is the latest.
LOAD_ORDER_COLUMNS = ("_loaded_at", "_file_name", "_file_row_number")

# Accepted values for the codes sent by source systems.
TENDER_TYPES = ("CASH", "CARD", "MPESA", "WALLET")
ORDER_STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")
SEGMENTS = ("VALUE", "MAINSTREAM", "PREMIUM")
LOYALTY_TIERS = ("BRONZE", "SILVER", "GOLD", "PLATINUM")
AD_PLATFORMS = ("google", "meta")
EVENT_TYPES = ("ad_click", "email_open", "page_view", "purchase")
RATINGS = (1, 2, 3, 4, 5)
REGIONS = ("KE", "QA")


@dataclass(frozen=True)
class Feed:
    """A feed delivered under ``<name>/`` in the landing zone, and its target raw table, if any.

    ``personal`` maps column names to the type of PII they contain.
    """

    name: str
    format: str
    columns: ColumnTypes
    table: str | None = None
    personal: Mapping[str, str] = field(default_factory=dict)

    def owns(self, path: Column) -> Column:
        """Check whether a landing path matches the feed's directory and file extension."""
        return path.startswith(f"{self.name}/") & path.endswith(f".{self.format}")


# JSON documents are stored as raw strings and parsed in staging, so a new field never fails a load.
_DOCUMENT_SCHEMA = {"v": "string"}
_DOCUMENT_PII_COLUMNS = {"v": "document"}

POS_SALES = Feed(
    "pos_sales",
    "csv",
    {
        "transaction_id": "string",
        "line_no": "int",
        "store_id": "string",
        "sku": "string",
        "qty": "decimal(10,2)",
        "unit_price": "decimal(12,2)",
        "discount": "decimal(12,2)",
        "loyalty_id": "string",
        "sold_at": "timestamp_ntz",
        "promo_code": "string",
        "tender_type": "string",
    },
    "pos_sales_lines",
)
POS_CONTROL = Feed(
    "pos_control",
    "csv",
    {
        "business_date": "date",
        "store_id": "string",
        "txn_count": "int",
        "line_count": "int",
        "gross_amount": "decimal(14,2)",
        "discount_amount": "decimal(14,2)",
        "net_amount": "decimal(14,2)",
    },
    "pos_control_totals",
)
ERP_PRODUCTS = Feed(
    "erp_products",
    "csv",
    {
        "sku": "string",
        "product_name": "string",
        "category": "string",
        "subcategory": "string",
        "brand": "string",
        "unit_cost": "decimal(12,2)",
        "list_price": "decimal(12,2)",
        "updated_at": "timestamp_ntz",
    },
    "erp_products",
)
ERP_STORES = Feed(
    "erp_stores",
    "csv",
    {
        "store_id": "string",
        "store_name": "string",
        "city": "string",
        "country_code": "string",
        "region": "string",
        "opened_date": "date",
        "size_sqm": "int",
        "updated_at": "timestamp_ntz",
    },
    "erp_stores",
)
ERP_INVENTORY = Feed(
    "erp_inventory",
    "csv",
    {
        "snapshot_date": "date",
        "store_id": "string",
        "sku": "string",
        "opening_qty": "int",
    },
    "erp_inventory",
)
ECOM_ORDERS = Feed(
    "ecom_orders",
    "parquet",
    {
        "order_id": "string",
        "order_line": "int",
        "web_customer_id": "string",
        "customer_email": "string",
        "sku": "string",
        "qty": "decimal(10,2)",
        "unit_price": "decimal(12,2)",
        "discount": "decimal(12,2)",
        "ordered_at": "timestamp_ntz",
        "order_status": "string",
        "ship_city": "string",
        "ship_country": "string",
        "delivery_method": "string",
    },
    "ecom_order_lines",
    {"customer_email": "email"},
)
CRM_CUSTOMERS = Feed(
    "crm_customers",
    "json",
    _DOCUMENT_SCHEMA,
    "crm_customer_docs",
    _DOCUMENT_PII_COLUMNS,
)
ADS = Feed("ads", "json", _DOCUMENT_SCHEMA, "ad_performance_docs")
WEB_EVENTS = Feed(
    "web_events", "json", _DOCUMENT_SCHEMA, "web_event_docs", _DOCUMENT_PII_COLUMNS
)
REVIEWS = Feed(
    "reviews", "json", _DOCUMENT_SCHEMA, "review_docs", _DOCUMENT_PII_COLUMNS
)

# Feeds read directly from the landing zone, with no raw table.
ORDER_DOCS = Feed("order_docs", "json", _DOCUMENT_SCHEMA)
ACCESS_HISTORY = Feed("access_history", "json", _DOCUMENT_SCHEMA)
QUERY_HISTORY = Feed("query_history", "json", _DOCUMENT_SCHEMA)
BRAND_EXPOSURE = Feed(
    "brand_exposure", "csv", {"email_sha256": "string", "creative": "string"}
)
ERASURE_REQUESTS = Feed("erasure_requests", "csv", {"customer_id": "string"})

CSV_FEEDS = (POS_SALES, POS_CONTROL, ERP_PRODUCTS, ERP_STORES, ERP_INVENTORY)
JSON_FEEDS = (CRM_CUSTOMERS, ADS, WEB_EVENTS, REVIEWS)
TEXT_FEEDS = CSV_FEEDS + JSON_FEEDS
FEED_BY_TABLE = {feed.table: feed for feed in (*TEXT_FEEDS, ECOM_ORDERS)}

"""Intraday refresh of the fact tables between nightly closes."""

from datetime import datetime

from tillmart.concurrency import run_concurrently
from tillmart.marts.dimensions import publish_dimensions
from tillmart.marts.followers import refresh_followers
from tillmart.marts.fulfilment import refresh_fulfilment_fact
from tillmart.marts.inventory import refresh_inventory_fact
from tillmart.marts.sales import LOOKBACK_DAYS, refresh_sales_fact
from tillmart.plans.models import Models
from tillmart.sources.feeds import ECOM_ORDERS
from tillmart.sources.raw import RawTables
from tillmart.warehouse import Warehouse


def refresh_facts(
    raw: RawTables,
    warehouse: Warehouse,
    now: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> None:
    """Publish the dimensions, merge recently loaded rows into the fact tables and refresh downstream tables."""
    models = Models(raw)
    publish_dimensions(models, warehouse)
    refresh_sales_fact(models, warehouse, now, lookback_days, full_refresh)
    run_concurrently(
        raw.spark,
        lambda: refresh_followers(raw, warehouse, now),
        lambda: refresh_inventory_fact(models, warehouse, lookback_days, full_refresh),
        lambda: refresh_fulfilment_fact(raw[ECOM_ORDERS.table], warehouse),
    )

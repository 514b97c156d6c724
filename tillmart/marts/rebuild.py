"""Backfill a date range of the sales fact from the raw tables.

An incremental merge never deletes rows or reprocesses older ones. A backfill removes orders that were cancelled later
and applies late-arriving product or customer records, without a full refresh.
"""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.defaults import PREVIOUS_RUN_TIME, RUN_TIME
from tillmart.frames import literal_frame
from tillmart.functions.money import total
from tillmart.marts.dimensions import publish_dimensions
from tillmart.marts.followers import refresh_followers
from tillmart.marts.sales import (
    SALES_FACT,
    lines_sold_between,
    merge_sales_lines,
    refresh_sales_fact,
)
from tillmart.plans.models import Models
from tillmart.plans.sales import FACT_COLUMNS
from tillmart.sources.feeds import ECOM_ORDERS, POS_SALES
from tillmart.sources.raw import RawTables
from tillmart.warehouse import Warehouse

log = logging.getLogger(__name__)


def rebuild_days(
    raw: RawTables, warehouse: Warehouse, first_day: date, last_day: date, now: datetime
) -> DataFrame:
    """Overwrite a range of sale dates in one commit and return its line count and net sales before and after.

    A line whose sale date moved into the range is removed from its old date. All other dates are unchanged.
    """
    days = [
        (first_day + timedelta(days=n)).isoformat()
        for n in range((last_day - first_day).days + 1)
    ]

    def compute_totals(state: str) -> tuple:
        return (
            state,
            *warehouse.table(SALES_FACT)
            .read(days)
            .agg(F.count("*"), total("net_amount"))
            .first(),
        )

    models = Models(raw)
    totals_before = compute_totals("before")
    publish_dimensions(models, warehouse)
    lines = lines_sold_between(
        raw[POS_SALES.table], raw[ECOM_ORDERS.table], first_day, last_day
    )
    merge_sales_lines(models, warehouse, lines, now, whole_days=days)
    refresh_followers(raw, warehouse, now)
    totals = [totals_before, compute_totals("after")]
    log.info("rebuilt %s to %s: %s", first_day, last_day, totals)
    return literal_frame(
        raw.spark, totals, "state string, lines bigint, net_sales decimal(18,2)"
    )


def sales_fact_day_rebuild(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 12, 10),
    last_day: date = date(2025, 12, 16),
) -> DataFrame:
    """Build the sales fact as of the previous run, then backfill a date range (one week by default) from all data."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_sales_fact(
        Models(raw.as_of(PREVIOUS_RUN_TIME)), warehouse, PREVIOUS_RUN_TIME
    )
    rebuild_days(raw, warehouse, first_day, last_day, RUN_TIME)
    return warehouse.table(SALES_FACT).read().select(*FACT_COLUMNS)

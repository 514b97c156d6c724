"""Publish the staging models as views and report counts of the raw rows they drop."""

import logging
from contextlib import suppress
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession

from tillmart.frames import union_all
from tillmart.plans import staging
from tillmart.sources.raw import RawTables

log = logging.getLogger(__name__)

CURRENT_CUSTOMERS_VIEW = "stage_customers_current"


def publish_view(model: staging.Staging, raw: RawTables) -> DataFrame:
    """Register a staging model as a temp view with the same name and return the staged DataFrame.

    Row count metrics are collected during the first action on the returned DataFrame and logged afterwards.
    """
    input_observation = Observation()
    output_observation = Observation()
    observed_df = model.observed(
        raw[model.source], input_observation, output_observation
    )

    def log_row_counts() -> None:
        # Metrics are unavailable if the session stops first, or if Spark optimizes away an empty plan.
        with suppress(Py4JError, PySparkException, ConnectionError):
            counts = input_observation.get | output_observation.get
            level = (
                logging.WARNING
                if counts.get("unreadable_rows") or counts.get("keyless_rows")
                else logging.INFO
            )
            log.log(level, "staged %s: %s", model.name, counts)

    Thread(target=log_row_counts, name=f"report-{model.name}", daemon=True).start()
    model(raw[model.source]).createOrReplaceTempView(model.name)
    return observed_df


def stage_pos_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage cleaned, deduplicated POS sales lines."""
    return publish_view(staging.POS_LINES, RawTables(spark, data_dir))


def stage_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage cleaned online order lines, keeping the latest export of each."""
    return publish_view(staging.ORDER_LINES, RawTables(spark, data_dir))


def stage_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed CRM change records, flag each customer's latest, and register a view of current customers."""
    raw = RawTables(spark, data_dir)
    model = staging.CUSTOMER_CHANGES
    observed_df = publish_view(model, raw)
    changes = model(raw[model.source])
    staging.current_customers(changes).createOrReplaceTempView(CURRENT_CUSTOMERS_VIEW)
    staging.mark_latest_change(changes).createOrReplaceTempView(model.name)
    return staging.mark_latest_change(observed_df)


def stage_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed, deduplicated clickstream events."""
    return publish_view(staging.WEB_EVENTS, RawTables(spark, data_dir))


def stage_ad_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest ad platform record per ad and day."""
    return publish_view(staging.AD_PERFORMANCE, RawTables(spark, data_dir))


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed product reviews, keeping the latest version of each."""
    return publish_view(staging.REVIEWS, RawTables(spark, data_dir))


def stage_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest POS control totals per store and day."""
    return publish_view(staging.CONTROL_TOTALS, RawTables(spark, data_dir))


def stage_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage deduplicated change records from the product master."""
    return publish_view(staging.PRODUCT_CHANGES, RawTables(spark, data_dir))


def stage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest opening stock count per day, store and product."""
    return publish_view(staging.INVENTORY, RawTables(spark, data_dir))


def reconcile_row_counts(raw: RawTables) -> DataFrame:
    """Count the raw rows that were malformed, missing a key, superseded or staged, per staging model."""
    return union_all(
        model.row_counts(raw[model.source]) for model in staging.STAGING_MODELS
    )


def staging_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging row count reconciliation for all ten raw tables."""
    return reconcile_row_counts(RawTables(spark, data_dir))

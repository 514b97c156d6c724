"""Audit reports on where PII is stored and who has accessed it."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.concurrency import run_concurrently
from tillmart.defaults import RUN_TIME
from tillmart.frames import literal_frame, union_all
from tillmart.functions.json_fields import elements, member, with_json_fields
from tillmart.functions.money import coalesce_zero
from tillmart.governance.tags import get_pii_columns
from tillmart.marketing.audiences import LAPSED_AUDIENCE, lapsed_audience
from tillmart.marts.dimensions import CUSTOMERS
from tillmart.plans.models import Models
from tillmart.sources.feeds import ACCESS_HISTORY, QUERY_HISTORY
from tillmart.sources.landing import LandingZone, open_landing_zone
from tillmart.warehouse import Warehouse

AUDIT_PERIOD = timedelta(days=30)
EXCERPT_LENGTH = 120

_ACCESS_FIELDS = {
    "query_id": "string",
    "query_start_time": "timestamp",
    "user_name": "string",
    "base_objects_accessed": "nested",
    "policies_referenced": "nested",
}
_QUERY_FIELDS = {"query_id": "string", "role_name": "string", "query_text": "string"}
_INVENTORY_SCHEMA = "table_name string, column_name string, pii_kind string, filled_rows bigint, customers bigint"


def _profile_pii_columns(table_name: str, df: DataFrame) -> DataFrame:
    pii_kinds = get_pii_columns(df)
    has_customer_id = "customer_id" in df.columns

    def profile_column(column: str) -> Column:
        non_null_rows = coalesce_zero(F.sum(column), "bigint")
        customer_count = (
            F.count(F.when(F.col(column) > 0, F.col("_person")))
            if has_customer_id
            else F.lit(None)
        )
        profile = F.struct(
            F.lit(table_name),
            F.lit(column),
            F.lit(pii_kinds[column]),
            non_null_rows,
            customer_count,
        )
        return profile.cast(f"struct<{_INVENTORY_SCHEMA}>")

    count_exprs = [F.count(column).alias(column) for column in pii_kinds]
    per_customer_df = df.groupBy(
        (F.col("customer_id") if has_customer_id else F.lit(0)).alias("_person")
    ).agg(*count_exprs)
    return per_customer_df.agg(
        F.array(*map(profile_column, pii_kinds)).alias("findings")
    ).select(F.inline("findings"))


def build_pii_inventory(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """List the tables' PII-tagged columns, with counts of rows and customers that have a non-null value.

    The customer count is null for tables without a ``customer_id`` column.
    """
    tables = {name: warehouse.table(name).read() for name in table_names}
    profiles = [
        _profile_pii_columns(name, df)
        for name, df in tables.items()
        if get_pii_columns(df)
    ]
    return union_all(
        profiles or [literal_frame(warehouse.spark, [], _INVENTORY_SCHEMA)]
    )


def audit_column_access(
    landing: LandingZone, table_name: str, columns: Sequence[str], since: datetime
) -> DataFrame:
    """Report who read the given table columns after ``since``, under which role, and whether a policy applied."""
    access_df = with_json_fields(
        landing.of([ACCESS_HISTORY]).records(), "record", _ACCESS_FIELDS
    )
    queries_df = with_json_fields(
        landing.of([QUERY_HISTORY]).records(), "record", _QUERY_FIELDS
    )
    reads_df = (
        access_df.where(F.col("query_start_time") > since)
        .withColumn("object", F.explode(elements("base_objects_accessed")))
        .where(member("object", "objectName") == table_name)
        .withColumn("column", F.explode(elements("object", "columns")))
        .select(
            "query_id",
            "query_start_time",
            "user_name",
            member("column", "columnName").alias("column_name"),
            F.col("policies_referenced").isNotNull().alias("policy_applied"),
        )
        .where(F.col("column_name").isin(*columns))
    )
    excerpt = F.substring("query_text", 1, EXCERPT_LENGTH).alias("query_excerpt")
    # Both logs contain duplicates, so deduplicate before joining to avoid fan-out.
    joined_df = reads_df.distinct().join(
        queries_df.select("query_id", "role_name", excerpt).distinct(), "query_id"
    )
    return joined_df.select(
        "query_id",
        "query_start_time",
        "user_name",
        "role_name",
        "column_name",
        "policy_applied",
        "query_excerpt",
    )


def pii_inventory(spark: SparkSession, data_dir: str, builds: int = 2) -> DataFrame:
    """Rebuild the customer dimension and lapsed audience, then return their PII inventory."""
    models = Models.from_raw(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    customers_df = models.customer_dimension
    audience_df = lapsed_audience(models)
    for _ in range(builds):
        run_concurrently(
            spark,
            lambda: warehouse.publish(CUSTOMERS, customers_df),
            lambda: warehouse.publish(LAPSED_AUDIENCE, audience_df),
        )
    return build_pii_inventory(warehouse, warehouse.table_names())


def pii_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report who read customer emails or phone numbers in the last 30 days."""
    return audit_column_access(
        open_landing_zone(spark, data_dir),
        "CORE.DIM_CUSTOMER",
        ["EMAIL", "PHONE"],
        RUN_TIME - AUDIT_PERIOD,
    )

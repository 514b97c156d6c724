"""Role-based SQL access to warehouse tables, with table grants, column masking and row-level security.

Each query runs in an isolated session that exposes only the role's tables, as masked and region-filtered views.
This is not a sandbox: anyone who can read the files directly or make Spark run a script can bypass it.
"""

import re
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillmart.concurrency import run_concurrently
from tillmart.defaults import RUN_TIME
from tillmart.frames import literal_frame
from tillmart.governance.access import grant_regions, read_as_role
from tillmart.governance.masking import mask_for_role
from tillmart.governance.tags import tag_pii_columns
from tillmart.marketing.audiences import LAPSED_AUDIENCE, lapsed_audience
from tillmart.marts.dimensions import CUSTOMERS, DIMENSIONS, publish_model
from tillmart.marts.sales import SALES_FACT, refresh_sales_fact
from tillmart.plans import staging
from tillmart.plans.models import Models
from tillmart.quality.reconciliation import RECONCILIATION, refresh_reconciliation
from tillmart.sources.feeds import FEED_BY_TABLE, POS_SALES
from tillmart.warehouse import Warehouse

_STAGING_VIEWS = {model.name: model for model in staging.STAGING_MODELS}
_TABLE_ALIASES = {"sales_fact_build": SALES_FACT.name}

# Tables by access area. Unlisted tables default to raw, the most restricted area.
AREAS = {
    "core": (*(spec.name for spec in DIMENSIONS), "review_scores"),
    "sales": (
        "sales_fact",
        "inventory_daily_fact",
        "order_fulfilment_fact",
        "daily_region_rollup",
        "daily_sales",
        "live_stock",
        "store_daily_rank",
        "demand_forecast",
    ),
    "marketing": (
        "ad_performance_fact",
        "touchpoint_fact",
        "attribution_fact",
        "roas_report",
        "lapsed_high_value_audience",
        "rfm_segments",
        "customer_features",
        "churn_scores",
        "customer_value_forecast",
    ),
    "ops": (
        "pos_reconciliation",
        "pos_reconciliation_failures",
        "arrival_completeness",
        "source_freshness",
        "nightly_summary",
        "model_test_results",
        "mart_test_results",
        "data_metrics_history",
    ),
    "staging": tuple(_STAGING_VIEWS),
    "raw": tuple(FEED_BY_TABLE),
}
AREA_GRANTS = {
    "FR_REGION_QA_MANAGER": ("core", "sales"),
    "FR_ANALYST": ("core", "sales", "ops"),
    "FR_MARKETING": ("core", "sales", "marketing"),
    "FR_DATA_SCIENTIST": ("core", "sales", "marketing", "ops", "staging"),
    "RETAIL_ENGINEER": tuple(AREAS),
}

_AREA_BY_TABLE = {name: area for area, names in AREAS.items() for name in names}
# Matches functions that invoke arbitrary Java code, and the IDENTIFIER clause, which could construct their names.
_UNSAFE_FUNCTION_PATTERN = re.compile(
    r"\b(java_method|reflect|try_reflect|identifier)[`\s]*[(/-]", re.IGNORECASE
)


class AccessDenied(PermissionError):
    """Raised when a query references a nonexistent table, or a table or function its role may not use."""


def _resolve_view(warehouse: Warehouse, role: str, table_name: str) -> DataFrame | None:
    table_name = _TABLE_ALIASES.get(table_name, table_name)
    model = _STAGING_VIEWS.get(table_name)
    table = warehouse.table(model.source if model else table_name)
    if (
        _AREA_BY_TABLE.get(table_name, "raw") not in AREA_GRANTS.get(role, ())
        or not table.exists
    ):
        return None
    if model:
        staged_df = (
            model.sieved(table.read())
            if model is staging.POS_LINES
            else model(table.read())
        )
        return mask_for_role(tag_pii_columns(staged_df, model.personal), role)
    return read_as_role(warehouse, table_name, role)


def _create_restricted_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.runSQLOnFiles", False)
    return session


def query_as_role(warehouse: Warehouse, role: str, query: str) -> DataFrame:
    """Run a query as a role against the currently published tables. Unknown roles cannot read any table."""
    if unsafe_match := _UNSAFE_FUNCTION_PATTERN.search(query):
        raise AccessDenied(f"{unsafe_match[1]} may not be used")
    session = _create_restricted_session(warehouse.spark)
    session_warehouse = Warehouse(session, warehouse.root)
    for name in {*warehouse.table_names(), *_STAGING_VIEWS, *_TABLE_ALIASES}:
        if name in query.lower() and (
            view_df := _resolve_view(session_warehouse, role, name)
        ):
            view_df.createTempView(name)
    try:
        # A view must be defined by a query, so this rejects statements that write data or change settings.
        session.sql(
            f"CREATE TEMPORARY VIEW answer AS SELECT * FROM (\n{query.strip().rstrip(';')}\n)"
        )
    except AnalysisException as error:
        if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
            raise AccessDenied(
                f"{role} has no table {error.getMessageParameters()['relationName']}"
            ) from None
        raise
    return session.table("answer")


def _probe_access(warehouse: Warehouse, role: str, table_name: str) -> tuple:
    try:
        df = query_as_role(warehouse, role, f"SELECT * FROM {table_name}")
    except AccessDenied:
        return role, table_name, False, None, None
    email_count_expr = "count(DISTINCT email)" if "email" in df.columns else "NULL"
    return role, table_name, True, *df.selectExpr("count(*)", email_count_expr).first()


def governed_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each role's access to one table per area, with counts of visible rows and distinct emails."""
    models = Models.from_raw(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    publish_model(CUSTOMERS, models, warehouse)
    refresh_sales_fact(models, warehouse, RUN_TIME)
    run_concurrently(
        spark,
        lambda: grant_regions(warehouse),
        lambda: warehouse.publish(POS_SALES.table, models.raw[POS_SALES.table]),
        lambda: warehouse.publish(LAPSED_AUDIENCE, lapsed_audience(models)),
        lambda: refresh_reconciliation(models.raw, warehouse, RUN_TIME),
    )
    marts = (
        CUSTOMERS.name,
        "sales_fact_build",
        RECONCILIATION.name,
        LAPSED_AUDIENCE.name,
    )

    def probe_tables(role: str) -> list[tuple]:
        return [
            _probe_access(warehouse, role, name)
            for name in (*marts, staging.POS_LINES.name, POS_SALES.table)
        ]

    results = run_concurrently(
        spark, *(partial(probe_tables, role) for role in AREA_GRANTS)
    )
    schema = "role_name string, table_name string, allowed boolean, visible_rows bigint, distinct_emails bigint"
    return literal_frame(spark, [row for rows in results for row in rows], schema)

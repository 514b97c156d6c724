"""Full and incremental loads of the sales fact."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.concurrency import run_concurrently
from tillmart.defaults import PREVIOUS_RUN_TIME, RUN_TIME
from tillmart.frames import union_all
from tillmart.functions.keys import receipt_day
from tillmart.functions.times import to_local_date
from tillmart.operators.history import unbounded_validity_columns
from tillmart.plans import dimensions, identity, sales, staging
from tillmart.plans.models import Models
from tillmart.quality.checks import (
    WARN,
    CheckFailedError,
    Frames,
    RowCheck,
    accepted,
    primary_key,
    references,
)
from tillmart.quality.histories import overlapping_versions
from tillmart.sources.raw import get_last_load_time
from tillmart.storage.table import Day
from tillmart.summaries import DailySummary
from tillmart.warehouse import TableSpec, Warehouse

# Reprocess lines loaded up to this many days before the watermark, in case a load overlapped a run.
LOOKBACK_DAYS = 3

# An amount that overflows its column type is stored as null, so a null amount with non-null operands means overflow.
_NO_OVERFLOW_CONDITION = (
    "quantity IS NULL OR cost_amount IS NOT NULL"
    " AND (unit_price IS NULL OR gross_amount + net_amount + margin_amount IS NOT NULL)"
)
_FOREIGN_KEY_CHECKS = (
    references("store_sk", "store_dimension"),
    references("product_sk", "product_dimension"),
    # Warn only: a guest's first order may be loaded after the dimension was built. The next build adds the guest.
    references("customer_sk", "customer_dimension", severity=WARN),
)

SALES_FACT = TableSpec(
    "sales_fact",
    key=("sales_line_key",),
    locator="_receipt_day",
    day_column="sale_date",
    cluster_by=("store_id", "transaction_id", "line_no"),
    lookup_by=("customer_id",),
    columns={**sales.FACT_COLUMNS, "_receipt_day": "date", "_updated_at": "timestamp"},
    checks=(
        *primary_key("sales_line_key"),
        *_FOREIGN_KEY_CHECKS,
        references("promotion_sk", "promotion_dimension"),
        RowCheck("net_amount", "fits_type", _NO_OVERFLOW_CONDITION, severity=WARN),
    ),
    tests=(
        *_FOREIGN_KEY_CHECKS,
        references("date_key", "date_dimension"),
        accepted("sales_channel", (sales.STORE, dimensions.ONLINE)),
    ),
    packing=sales.FACT_PACKING,
)
OVERFLOWED_SALES = DailySummary(
    "overflowed_sales_lines",
    SALES_FACT.name,
    lambda fact: fact.where(~F.expr(_NO_OVERFLOW_CONDITION)),
)


def assert_no_dimension_fanout(models: Models) -> None:
    """Raise if a sale could join to multiple rows of a dimension, which would double-count its revenue."""

    def select_intervals(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        key = F.struct(F.lit(name).alias("dimension"), F.array(*keys).alias("member"))
        return df.select(key.alias("key"), "valid_from", "valid_to")

    histories = {"product": models.product_history, "customer": models.customer_history}
    intervals = [
        select_intervals(name, history.versions, history.keys)
        for name, history in histories.items()
    ]
    intervals.append(
        select_intervals(
            "store",
            models.store_dimension.withColumns(unbounded_validity_columns()),
            ["store_id"],
        )
    )
    if overlap := overlapping_versions(union_all(intervals), "key").first():
        raise CheckFailedError(
            f"the {overlap.key.dimension} dimension has several rows at once for the same key"
        )


def _build_fact_with_dimensions(
    models: Models, lines: DataFrame, run_time: datetime
) -> tuple[DataFrame, Frames]:
    """Return the fact rows for ``lines`` with metadata columns, and the dimensions for their foreign key checks."""
    spark = models.spark
    metadata_columns = {
        SALES_FACT.locator: receipt_day("transaction_id"),
        "_updated_at": F.lit(run_time),
    }
    run_concurrently(
        spark, lambda: models.product_history, lambda: models.customer_history
    )
    _, fact_df = run_concurrently(
        spark,
        lambda: assert_no_dimension_fanout(models),
        lambda: models.fact_of(lines).withColumns(metadata_columns),
    )
    orders = models.raw[staging.ORDER_LINES.source]
    customer_keys = models.published("customer_dimension") or dimensions.customer_keys(
        models.customer_history, orders
    )
    return fact_df, {
        "store_dimension": models.store_dimension,
        "product_dimension": models.product_dimension,
        "customer_dimension": customer_keys,
        "promotion_dimension": models.promotion_dimension,
    }


def lines_sold_between(
    pos_lines: DataFrame, order_lines: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the POS and online sales lines whose latest record has a sale date in the inclusive range."""
    return sales.union_sales_channels(
        staging.POS_LINES.matching(
            pos_lines, to_local_date("sold_at").between(first_day, last_day)
        ),
        staging.ORDER_LINES.matching(
            order_lines, to_local_date("ordered_at").between(first_day, last_day)
        ),
    )


def merge_sales_lines(
    models: Models,
    warehouse: Warehouse,
    lines: DataFrame,
    run_time: datetime,
    whole_days: Collection[Day] = (),
) -> DataFrame:
    """Upsert sales lines into the stored fact. Unmatched stored rows are deleted only for dates in ``whole_days``."""
    stored = warehouse.merge(
        SALES_FACT, *_build_fact_with_dimensions(models, lines, run_time), whole_days
    )
    return models.adopt(SALES_FACT.name, stored)


def refresh_sales_fact(
    models: Models,
    warehouse: Warehouse,
    run_time: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> DataFrame:
    """Refresh the stored sales fact and return it.

    The first run, or a full refresh, builds the entire table. Later runs merge only recently loaded lines. The
    watermark uses load time rather than sale time, so late-arriving files are always picked up. Other rows keep
    their surrogate keys until a full refresh, even if a dimension record arrived late.
    """
    table = warehouse.table(SALES_FACT)
    watermark = (
        None if full_refresh or not table.exists else get_last_load_time(table.read())
    )
    if watermark is None:
        spec = replace(SALES_FACT, packing=sales.NEW_FACT_PACKING)
        stored = warehouse.publish(
            spec, *_build_fact_with_dimensions(models, models.sales_lines, run_time)
        )
        return models.adopt(SALES_FACT.name, stored)

    # Deduplication keeps each line's most recently loaded record, so the filter can be pushed down to the scan.
    is_recent = F.col("_loaded_at") > watermark - timedelta(days=lookback_days)
    recent = [
        model(models.raw[model.source].where(is_recent))
        for model in (staging.POS_LINES, staging.ORDER_LINES)
    ]
    return merge_sales_lines(
        models, warehouse, sales.union_sales_channels(*recent), run_time
    )


def sales_lines_unioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store and online sales in a common schema, with returns as negatives and customer IDs resolved."""
    models = Models.from_raw(spark, data_dir)
    common_columns = models.sales_lines.drop(
        *identity.IDENTIFIER_COLUMNS, "_loaded_at"
    ).columns
    resolved = identity.resolve_customers(models.sales_lines, models.crm_identities)
    return resolved.select(*common_columns, "customer_id", "_loaded_at")


def sales_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact from the raw feeds, keyed to the dimension versions valid at the time of sale."""
    stored = refresh_sales_fact(
        Models.from_raw(spark, data_dir), Warehouse.scratch(spark), RUN_TIME
    )
    return stored.select(*sales.FACT_COLUMNS)


def sales_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact as of the previous run, then incrementally merge the data loaded since."""
    models = Models.from_raw(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_sales_fact(
        Models(models.raw.as_of(PREVIOUS_RUN_TIME)), warehouse, PREVIOUS_RUN_TIME
    )
    return refresh_sales_fact(models, warehouse, RUN_TIME).select(*sales.FACT_COLUMNS)

"""SCD Type 2 histories built from periodic snapshots of sources that only expose their current state."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.defaults import RUN_TIME
from tillmart.functions.times import min_valid_from, max_valid_to, timestamp_ntz_literal
from tillmart.governance.tags import tag_pii_columns
from tillmart.operators.history import apply_snapshot, comparison_key
from tillmart.plans import dimensions, staging
from tillmart.plans.models import Models
from tillmart.quality.histories import enforce_sound_history
from tillmart.sources.raw import RawTables
from tillmart.storage.table import Table
from tillmart.warehouse import Warehouse

CUSTOMER_SNAPSHOTS = "customer_snapshots"
STORE_SNAPSHOTS = "store_snapshots"
PROFILE_HISTORY = "customer_profile_history"

MONTHLY_RUN_TIMES = (
    datetime(2025, 10, 1, 4, tzinfo=UTC),
    datetime(2025, 11, 1, 4, tzinfo=UTC),
    datetime(2025, 12, 1, 4, tzinfo=UTC),
    datetime(2026, 1, 1, 4, tzinfo=UTC),
)

# The profile history is built from change records up to this load time, and from snapshots after it.
SNAPSHOT_START_TIME = datetime(2025, 11, 1, tzinfo=UTC)

_PROFILE_COLUMNS = (
    "customer_id",
    "email",
    "segment",
    "loyalty_tier",
    "city",
    "country_code",
)
_CUSTOMER_COLUMNS = (
    "customer_id",
    "loyalty_id",
    "email",
    *dimensions.CUSTOMER_TRACKED_COLUMNS,
    "marketing_consent",
)
_PII_COLUMNS = {"email": "email"}
_STORE_TRACKED_COLUMNS = ("store_name", "city", "region", "size_sqm")


def _read_history_or_empty(table: Table, snapshot: DataFrame) -> DataFrame:
    return (
        table.read()
        if table.exists
        else snapshot.withColumn("valid_to", max_valid_to()).limit(0)
    )


def _is_newer_version(stored: Column, seen: Column) -> Column:
    """Check that the snapshot row is strictly newer than the stored version, which makes reruns idempotent."""
    return seen["valid_from"] > stored["valid_from"]


def snapshot_customers(table: Table, current_customers: DataFrame) -> None:
    """Add a version for each customer whose ``updated_at`` is later than their current version's ``valid_from``."""
    snapshot = current_customers.select(
        *_CUSTOMER_COLUMNS, F.col("updated_at").alias("valid_from")
    )
    history = apply_snapshot(
        _read_history_or_empty(table, snapshot),
        snapshot,
        "customer_id",
        _is_newer_version,
    )
    table.overwrite(tag_pii_columns(history, _PII_COLUMNS))


def snapshot_stores(table: Table, stores: DataFrame, run_time: datetime) -> None:
    """Add a version for each physical store whose tracked columns changed. The source's update time is unreliable."""

    def has_changed(stored: Column, seen: Column) -> Column:
        before, after = (
            F.struct(*[row[name].alias(name) for name in _STORE_TRACKED_COLUMNS])
            for row in (stored, seen)
        )
        return _is_newer_version(stored, seen) & (before != after)

    physical_stores = stores.where(F.col("store_type") == dimensions.PHYSICAL)
    snapshot = physical_stores.select(
        "store_id",
        *_STORE_TRACKED_COLUMNS,
        "opened_date",
        timestamp_ntz_literal(run_time).alias("valid_from")
    )
    table.overwrite(
        apply_snapshot(
            _read_history_or_empty(table, snapshot), snapshot, "store_id", has_changed
        )
    )


def merge_profile_snapshot(
    table: Table, current_customers: DataFrame, run_time: datetime
) -> None:
    """Close versions whose segment, tier or location changed and insert new ones, in a single audited commit."""

    def has_changed(stored: Column, seen: Column) -> Column:
        before, after = (
            comparison_key([row[name] for name in dimensions.CUSTOMER_TRACKED_COLUMNS])
            for row in (stored, seen)
        )
        return _is_newer_version(stored, seen) & (before != after)

    snapshot = current_customers.select(
        *_PROFILE_COLUMNS, timestamp_ntz_literal(run_time).alias("valid_from")
    )
    history = _read_history_or_empty(table, snapshot).drop("is_current")
    merged = apply_snapshot(
        history, snapshot, "customer_id", has_changed, first_valid_from=min_valid_from()
    )
    flagged = merged.withColumn("is_current", F.col("valid_to") == max_valid_to())
    table.overwrite(
        tag_pii_columns(flagged, _PII_COLUMNS),
        audit=partial(enforce_sound_history, key="customer_id"),
    )


def _load_current_customers(raw: RawTables) -> DataFrame:
    return staging.current_customers(Models(raw).staged(staging.CUSTOMER_CHANGES))


def customer_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the profile history from change records, merge the current full snapshot, and return the result."""
    raw = RawTables(spark, data_dir)
    table = Warehouse.scratch(spark).table(PROFILE_HISTORY)
    initial_models = Models(raw.as_of(SNAPSHOT_START_TIME))
    versions = dimensions.customer_versions(initial_models.customer_changes)
    initial_history = versions.join(
        initial_models.current_customers.select("customer_id", "email"), "customer_id"
    )
    table.overwrite(
        initial_history.select(
            *_PROFILE_COLUMNS, "valid_from", "valid_to", "is_current"
        )
    )
    merge_profile_snapshot(table, _load_current_customers(raw), RUN_TIME)
    return table.read()


def customer_snapshot_history(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = MONTHLY_RUN_TIMES
) -> DataFrame:
    """Snapshot customers at each run time and return the resulting history."""
    raw = RawTables(spark, data_dir)
    table = Warehouse.scratch(spark).table(CUSTOMER_SNAPSHOTS)
    for run_time in runs:
        snapshot_customers(table, _load_current_customers(raw.as_of(run_time)))
    return table.read()


def store_snapshot_history(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = MONTHLY_RUN_TIMES
) -> DataFrame:
    """Snapshot stores at each run time and return the resulting history."""
    raw = RawTables(spark, data_dir)
    table = Warehouse.scratch(spark).table(STORE_SNAPSHOTS)
    for run_time in runs:
        snapshot_stores(table, Models(raw.as_of(run_time)).store_dimension, run_time)
    return table.read()

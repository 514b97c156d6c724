"""A change data feed of net inserts, updates and deletes between daily stock snapshots."""

from collections.abc import Callable
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import literal_frame
from tillmart.operators.changes import net_changes
from tillmart.operators.dedupe import latest_per_key
from tillmart.plans import staging
from tillmart.sources.raw import RawTables
from tillmart.storage.table import Table
from tillmart.warehouse import Warehouse

CHANGE_LOG = "stock_change_log"

# Sequence number of the run that logged a change. Changes apply by run, then by date, with deletes before inserts.
LOG_RUN = "log_run"

_KEY = ["version_date", "store_id", "sku"]


def replay_changes(changes_df: DataFrame) -> DataFrame:
    """Reconstruct stock levels by replaying the logged changes."""
    latest_df = latest_per_key(
        changes_df, ["store_id", "sku"], [LOG_RUN, "version_date", "action"]
    )
    return latest_df.where(F.col("action") == "INSERT").select("store_id", "sku", "qty")


def log_new_versions(change_log: Table, raw_inventory_df: DataFrame) -> None:
    """Append the diff between each new snapshot and the previous one. The first snapshot is logged as all inserts.

    The log is append-only. The last logged snapshot may have been recounted since, so it is diffed again,
    against the stock reconstructed from the log.
    """
    last_logged_date = change_log.mark("version_date")
    valid_df = raw_inventory_df.dropna(subset=list(staging.INVENTORY.key))
    if last_logged_date:
        valid_df = valid_df.where(
            F.col("snapshot_date") >= date.fromisoformat(last_logged_date)
        )
    # At most one row per calendar day, so this is safe to collect and broadcast.
    days = sorted(
        day for (day,) in valid_df.select("snapshot_date").distinct().collect()
    )
    next_dates_df = F.broadcast(
        literal_frame(
            valid_df.sparkSession,
            pairwise(days),
            "snapshot_date date, version_date date",
        )
    )

    stock_df = staging.INVENTORY(valid_df).select(
        "snapshot_date", "store_id", "sku", F.col("opening_qty").alias("qty")
    )
    previous_df = stock_df.join(next_dates_df, "snapshot_date").drop("snapshot_date")
    if last_logged_date and days:
        previous_df = previous_df.unionByName(
            replay_changes(change_log.read()).withColumn("version_date", F.lit(days[0]))
        )
    changes_df = net_changes(
        previous_df, stock_df.withColumnRenamed("snapshot_date", "version_date"), _KEY
    )
    bookmarks = {"version_date": days[-1].isoformat()} if days else {}
    change_log.append(
        changes_df.withColumn(LOG_RUN, F.lit(change_log.version + 1)), bookmarks
    )


def consume_changes(
    change_log: Table,
    target: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    include_existing: bool = True,
) -> None:
    """Append unconsumed changes to a consumer's target table.

    The consumer's bookmark is committed atomically with the rows, so it advances if and only if they are written.
    A new consumer starts at the beginning of the log, or gets only future changes if ``include_existing`` is False.
    """
    latest_version = change_log.version
    consumed_version = target.mark(
        CHANGE_LOG, 0 if include_existing else latest_version
    )
    if consumed_version < latest_version or not target.exists:
        new_changes_df = change_log.read().where(
            F.col(LOG_RUN).between(consumed_version + 1, latest_version)
        )
        target.append(transform(new_changes_df), {CHANGE_LOG: latest_version})


def stock_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stock changes as a new consumer receives them. Replaying them in order rebuilds every snapshot."""
    warehouse = Warehouse.scratch(spark)
    change_log = warehouse.table(CHANGE_LOG)
    target = warehouse.table("received_stock_changes")
    log_new_versions(change_log, RawTables(spark, data_dir)[staging.INVENTORY.source])
    consume_changes(change_log, target)
    return target.read().drop(LOG_RUN)

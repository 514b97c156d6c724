"""Backfill a date range of the sales fact from corrected sales files, with rollback support."""

import logging
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.concurrency import run_concurrently
from tillmart.defaults import RUN_TIME
from tillmart.frames import union_all
from tillmart.functions.money import coalesce_zero
from tillmart.ingest.history import LOAD_HISTORY, LoadHistory
from tillmart.ingest.loader import ABORT_STATEMENT, LoadAborted, RawLoader
from tillmart.marts.dimensions import publish_dimensions
from tillmart.marts.followers import refresh_followers
from tillmart.marts.sales import (
    SALES_FACT,
    lines_sold_between,
    merge_sales_lines,
    refresh_sales_fact,
)
from tillmart.plans.models import Models
from tillmart.sources.feeds import ECOM_ORDERS, POS_SALES
from tillmart.sources.landing import LandingZone, open_landing_zone
from tillmart.sources.raw import RawTables, get_last_load_time
from tillmart.storage.table import TableLayout, Table
from tillmart.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SalesBackfill:
    """A backfill of the sales files under ``prefix``, for sale dates from ``first_day`` to ``last_day``.

    The warehouse must contain both the raw sales table and the sales fact.
    """

    warehouse: Warehouse
    prefix: str
    first_day: date
    last_day: date

    def run(
        self, raw: RawTables, landing: LandingZone, run_time: datetime
    ) -> DataFrame:
        """Load, merge and reconcile the date range, and return its totals before and after the backfill.

        Any invalid record raises :class:`LoadAborted` before any table is modified.
        """
        loader = RawLoader(self.warehouse, ABORT_STATEMENT)
        sales = self.warehouse.table(POS_SALES.table)
        self._keep_copies(loader.history)
        corrected_feed = replace(POS_SALES, name=self.prefix.strip("/"))
        loader.load(landing, [corrected_feed], _next_load_time(sales.read(), run_time))

        models = Models(raw)
        publish_dimensions(models, self.warehouse)
        lines = lines_sold_between(
            sales.read(), raw[ECOM_ORDERS.table], self.first_day, self.last_day
        )
        merge_sales_lines(models, self.warehouse, lines, run_time)
        refresh_followers(raw, self.warehouse, run_time)
        return self.totals()

    def totals(self) -> DataFrame:
        """Return line counts and net sales per day and store in the range, for the backup and the current fact."""
        snapshots = {
            "before": self._copy(SALES_FACT.name).read(),
            "after": self.warehouse.table(SALES_FACT).read(),
        }
        snapshot_totals = union_all(
            df.where(F.col("sale_date").between(self.first_day, self.last_day))
            .groupBy("sale_date", "store_id")
            .agg(
                F.count("*").alias(f"lines_{suffix}"),
                F.sum("net_amount").alias(f"net_{suffix}"),
            )
            for suffix, df in snapshots.items()
        )
        return snapshot_totals.groupBy("sale_date", "store_id").agg(
            *[
                coalesce_zero(F.sum(f"lines_{suffix}"), "bigint").alias(
                    f"lines_{suffix}"
                )
                for suffix in snapshots
            ],
            *[
                coalesce_zero(F.sum(f"net_{suffix}")).alias(f"net_{suffix}")
                for suffix in snapshots
            ],
        )

    def roll_back(self, raw: RawTables, run_time: datetime) -> None:
        """Restore the raw sales table, sales fact and downstream tables to their state before the first attempt.

        Sales files loaded since then are removed from the load history, so the next load ingests them again. Other
        feeds are unaffected. The rollback fails if the raw table has since been rewritten, e.g. by a data erasure.
        """
        if not self._copy(LOAD_HISTORY).exists:
            raise LookupError(
                f"no backfill of {self.prefix} from {self.first_day} to {self.last_day} has been run"
            )
        sales = self.warehouse.table(POS_SALES.table)
        backup = self._copy(POS_SALES.table)
        if sales.rewrites != sales.mark(self._label, backup.mark("rewrites")):
            raise LookupError(
                f"{POS_SALES.table} has been rewritten since its copy was kept"
            )
        LoadHistory(self.warehouse).rewind(
            POS_SALES.table, self._copy(LOAD_HISTORY).read()
        )
        sales.overwrite(backup.read(), {self._label: sales.rewrites + 1})
        self.warehouse.table(SALES_FACT).overwrite(self._copy(SALES_FACT.name).read())
        refresh_followers(raw, self.warehouse, run_time)

    @property
    def _label(self) -> str:
        return f"backfill-{self.first_day}-{self.last_day}-{sha256(self.prefix.strip('/').encode()).hexdigest()[:12]}"

    def _copy(self, name: str) -> Table:
        """Return the backup table. It uses the default layout to avoid a shuffle; rollback restores the original."""
        return Table(
            self.warehouse.spark,
            f"{self.warehouse.root}/_restore/{self._label}/{name}",
            TableLayout(),
        )

    def _keep_copies(self, history: LoadHistory) -> None:
        """Back up the tables on the first attempt. The load history is written last to mark the backup as complete."""
        history.settle()
        if not self._copy(LOAD_HISTORY).exists:
            for name in (POS_SALES.table, SALES_FACT.name):
                table = self.warehouse.table(name)
                self._copy(name).overwrite(table.read(), {"rewrites": table.rewrites})
            self._copy(LOAD_HISTORY).overwrite(history.read())


def _next_load_time(raw: DataFrame, run_time: datetime) -> datetime:
    """Return a load time that makes new rows the latest versions, even if existing rows have future timestamps."""
    last_load_time = get_last_load_time(raw)
    return (
        max(run_time, last_load_time + timedelta(seconds=1))
        if last_load_time
        else run_time
    )


def sales_fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill September's corrected files and return line counts and net sales per day and store, before and after."""
    models = Models.from_raw(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.publish(POS_SALES.table, models.raw[POS_SALES.table]),
        lambda: refresh_sales_fact(models, warehouse, RUN_TIME),
    )
    backfill = SalesBackfill(
        warehouse, "pos_sales_resend/2025-09/", date(2025, 9, 1), date(2025, 9, 30)
    )
    try:
        return backfill.run(models.raw, open_landing_zone(spark, data_dir), RUN_TIME)
    except LoadAborted as error:
        log.error("nothing was backfilled: %s", error)
        return backfill.totals()

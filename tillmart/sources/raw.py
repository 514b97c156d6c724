"""Full and incremental reads of the raw tables in a data directory."""

from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import to_ddl, get_max_value
from tillmart.sources.feeds import FEED_BY_TABLE, LINEAGE_COLUMNS
from tillmart.storage.files import Folder
from tillmart.storage.table import Table

LOAD_OVERLAP = timedelta(days=3)


def _micros_to_datetime(microseconds: int | None) -> datetime | None:
    return (
        None
        if microseconds is None
        else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=microseconds)
    )


def get_last_load_time(df: DataFrame) -> datetime | None:
    """Return the latest ``_loaded_at`` timestamp, in UTC."""
    return _micros_to_datetime(get_max_value(df, F.unix_micros("_loaded_at")))


def get_last_load_time_by_table(df: DataFrame) -> dict[str, datetime | None]:
    """Return the latest ``_loaded_at`` timestamp for each ``table_name``, in UTC."""
    last_load_times = df.groupBy("table_name").agg(F.max(F.unix_micros("_loaded_at")))
    return {
        name: _micros_to_datetime(microseconds)
        for name, microseconds in last_load_times.collect()
    }


@dataclass(frozen=True)
class RawTables:
    """The source tables in a directory, stored as loader-managed ``<name>`` tables or plain ``<name>.parquet``.

    A table's files are listed on first access, so all steps of a job see the same snapshot during concurrent loads.
    """

    spark: SparkSession
    folder: str
    loaded_before: datetime | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        df = self.tables.get(name) or self.tables.setdefault(name, self._read(name))
        return (
            df.where(F.col("_loaded_at") < self.loaded_before)
            if self.loaded_before
            else df
        )

    def as_of(self, timestamp: datetime) -> Self:
        """Return a point-in-time view containing only the rows loaded before ``timestamp``."""
        return replace(self, loaded_before=timestamp)

    def progress(self, name: str) -> str:
        """Return a bookmark that marks all of the table's current rows as processed."""
        return self.bookmark(name, get_last_load_time(self[name]))

    def bookmark(self, name: str, last_load_time: datetime | None) -> str:
        """Build a bookmark from the table's rewrite count and an already known last load time."""
        return f"{self._loaded(name).rewrites} {last_load_time.isoformat() if last_load_time else ''}"

    def loaded_since(self, name: str, bookmark: str | None) -> DataFrame | None:
        """Return rows loaded since a bookmark, with a lookback in case a load overlapped the job that set it.

        Return None if a full refresh is required, such as after the table has been rewritten.
        """
        rewrite_count, _, last_load_time = (bookmark or "").partition(" ")
        if not last_load_time or int(rewrite_count) != self._loaded(name).rewrites:
            return None
        return self[name].where(
            F.col("_loaded_at") > datetime.fromisoformat(last_load_time) - LOAD_OVERLAP
        )

    def stored_bytes(self, name: str) -> int:
        """Return the table's storage size in bytes."""
        return Folder(self.spark, self.folder).size(
            name if self._loaded(name).exists else f"{name}.parquet"
        )

    def _loaded(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def _read(self, name: str) -> DataFrame:
        feed = FEED_BY_TABLE.get(name)
        table = self._loaded(name)
        parquet_path = f"{self.folder}/{name}.parquet"
        if table.exists:
            return table.read()
        reader = (
            self.spark.read.schema(to_ddl({**feed.columns, **LINEAGE_COLUMNS}))
            if feed
            else self.spark.read
        )
        return reader.parquet(parquet_path)

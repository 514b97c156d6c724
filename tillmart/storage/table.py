"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder and is committed by creating a numbered manifest that lists the table's
folders. A job that fails before the commit leaves the table unchanged. Data files are never modified or
deleted, so concurrent readers see a consistent snapshot. A table supports only one writer at a time.

    <table>/data/write=v<number>-<id>/[<day column>=<date>/]*.parquet
    <table>/_versions/<number>.json
"""

import json
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmart.frames import empty_frame
from tillmart.storage.files import COMPRESSION, Folder
from tillmart.storage.packing import ColumnEncoding

# A partition date in yyyy-MM-dd format, or None for the null partition.
Day = str | None
# Progress bookmarks, committed atomically with the rows they cover.
CommitMetadata = Mapping[str, int | str]
# Validates newly written rows and raises to abort the commit.
AuditCallback = Callable[[DataFrame], None]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SMALL_TASK_COUNT = 32


class SchemaError(ValueError):
    """Raised when a DataFrame's columns or types do not match the table schema."""


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout, used for partition pruning and data skipping.

    Rows are partitioned by ``day_column`` and sorted by ``cluster_by``. The ``lookup_by``
    columns get Bloom filters for point lookups.
    """

    day_column: str | None = None
    cluster_by: Sequence[str] = ()
    lookup_by: Sequence[str] = ()


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: Sequence[str] = ()
    marks: CommitMetadata = field(default_factory=dict)
    layout: TableLayout = TableLayout()
    rewrites: int = 0


def _parse_partition_day(folder: str) -> Day:
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else value


def merge_schemas(schema: StructType, incoming: StructType) -> StructType:
    """Return ``schema`` plus any new incoming columns. Names match case-insensitively; types must not change."""
    existing_types = {
        column.name.lower(): column.dataType.simpleString() for column in schema
    }
    for column in incoming:
        dtype = column.dataType.simpleString()
        if existing_types.get(column.name.lower(), dtype) != dtype:
            raise SchemaError(
                f"column {column.name} changes from {existing_types[column.name.lower()]} to {dtype}"
            )
    return StructType(
        [
            *schema,
            *(
                column
                for column in incoming
                if column.name.lower() not in existing_types
            ),
        ]
    )


def clustered(rows: DataFrame, layout: TableLayout) -> DataFrame:
    """Repartition and sort rows for the layout. Partitioning by day avoids range sampling, so rows are computed once.

    Rebalancing splits skewed days across tasks and coalesces small ones. With few shuffle partitions, the
    partition count is kept fixed instead, because file creation then dominates the run time.
    """
    day_column = layout.day_column
    sort_columns = layout.cluster_by
    if not day_column:
        return (
            rows.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
            if sort_columns
            else rows
        )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = (
        rows.repartition(num_partitions, day_column)
        if num_partitions <= _SMALL_TASK_COUNT
        else rows.hint("rebalance", day_column)
    )
    return partitioned_df.sortWithinPartitions(day_column, *sort_columns)


class Table:
    """A versioned Parquet table. ``layout`` defaults to the layout of the latest commit.

    ``packing`` reduces shuffle size during writes without changing the stored values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout | None = None,
        packing: ColumnEncoding = ColumnEncoding(),
    ):
        self.spark = spark
        self.packing = packing
        self._folder = Folder(spark, path)
        self._declared_layout = layout
        self.path = self._folder.path
        self.data_path = f"{self.path}/data"

    @property
    def layout(self) -> TableLayout:
        """The layout used for new writes."""
        return self._declared_layout or self._load().layout

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if there are no commits."""

        def is_uncommitted(number: int) -> bool:
            return not self._folder.exists(f"_versions/{number}.json")

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_uncommitted)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._folder.exists("_versions/1.json")

    @property
    def rewrites(self) -> int:
        """The number of commits that were not append-only."""
        return self._load().rewrites

    def mark(self, name: str, default: int | str | None = None) -> int | str | None:
        """Return the committed value of a bookmark, or ``default`` if it is not set."""
        return self._load().marks.get(name, default)

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given day partitions."""
        snapshot = self._load()
        if not snapshot.number:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._scan(
            snapshot.schema,
            (
                f
                for f in snapshot.folders
                if days is None or _parse_partition_day(f) in days
            ),
        )

    def days_changed_since(self, version: int) -> set[Day]:
        """Return the day partitions that may have changed since ``version``."""
        return {
            _parse_partition_day(folder)
            for folder in set(self._load(version).folders) ^ set(self._load().folders)
        }

    def data_folders(self) -> list[str]:
        """Return the Parquet folders in the current snapshot."""
        return [f"{self.data_path}/{folder}" for folder in self._load().folders]

    def is_undecided(self, write_folder: str) -> bool:
        """Return whether a write is pending, meaning that its target version has not been committed yet."""
        version_match = re.match(r"write=v([0-9]+)-", write_folder)
        return bool(version_match) and not self._folder.exists(
            f"_versions/{version_match[1]}.json"
        )

    def superseded_folders(self) -> list[str]:
        """Return the replaced or orphaned folders for a retention job to delete."""
        write_folders = [
            write_folder
            for write_folder in self._folder.names("data")
            if not self.is_undecided(write_folder)
        ]
        stored_paths = (
            f"{self.data_path}/{folder}"
            for write_folder in write_folders
            for folder in self._days_of(write_folder) or [write_folder]
        )
        return sorted(set(stored_paths) - set(self.data_folders()))

    def overwrite(
        self,
        rows: DataFrame,
        bookmarks: CommitMetadata | None = None,
        audit: AuditCallback | None = None,
    ) -> None:
        """Overwrite the table's data and schema."""
        self._change(
            replace(self._load(), schema=rows.schema, folders=()),
            rows,
            bookmarks,
            audit,
        )

    def append(self, rows: DataFrame, bookmarks: CommitMetadata | None = None) -> None:
        """Append rows. New columns are added to the schema and are null for existing rows."""
        self._change(self._load(), rows, bookmarks)

    def replace_days(
        self,
        rows: DataFrame,
        days: Collection[Day] | None,
        bookmarks: CommitMetadata | None = None,
        audit: AuditCallback | None = None,
    ) -> None:
        """Overwrite the given day partitions, or the whole table if ``days`` is None."""
        snapshot = self._load()
        retained_folders = [
            folder
            for folder in snapshot.folders
            if days is not None and _parse_partition_day(folder) not in days
        ]
        self._change(
            replace(snapshot, folders=retained_folders), rows, bookmarks, audit
        )

    def compact(self, threshold_bytes: int = 128 << 20) -> None:
        """Compact the small folders created by frequent appends into one per day, without changing any rows."""
        snapshot = self._load()
        day_column = self.layout.day_column
        small_folders_by_day = defaultdict(list)
        for folder in snapshot.folders:
            if self._folder.size(f"data/{folder}") < threshold_bytes:
                small_folders_by_day[
                    _parse_partition_day(folder) if day_column else None
                ].append(folder)
        if folders_to_compact := {
            folder
            for folders in small_folders_by_day.values()
            if len(folders) > 1
            for folder in folders
        }:
            retained_folders = [
                folder
                for folder in snapshot.folders
                if folder not in folders_to_compact
            ]
            self._change(
                replace(snapshot, folders=retained_folders),
                self._scan(snapshot.schema, folders_to_compact),
            )

    def _change(
        self,
        base: _Version,
        rows: DataFrame,
        bookmarks: CommitMetadata | None = None,
        audit: AuditCallback | None = None,
    ) -> None:
        schema = merge_schemas(base.schema, rows.schema)
        write_folder = f"write=v{base.number + 1}-{uuid4().hex}"
        canonical_names = {column.lower(): column for column in schema.names}
        new_folders = self._write(
            rows.toDF(*[canonical_names[column.lower()] for column in rows.columns]),
            write_folder,
        )
        if audit:
            audit(self._scan(schema, new_folders))
        folders = [*base.folders, *new_folders]
        bookmarks = {**base.marks, **(bookmarks or {})}
        rewrites = base.rewrites + (
            len(base.folders) < len(self._load(base.number).folders)
        )
        self._commit(
            _Version(base.number + 1, schema, folders, bookmarks, self.layout, rewrites)
        )

    def _write(self, rows: DataFrame, write_folder: str) -> list[str]:
        layout = self.layout
        bloom_filter_options = {
            f"parquet.bloom.filter.enabled#{column}": True
            for column in layout.lookup_by
        }
        clustered_df = self.packing.through(
            rows,
            partial(clustered, layout=layout),
            (layout.day_column, *layout.cluster_by),
        )
        writer = clustered_df.write.options(**bloom_filter_options).option(
            "parquet.bloom.filter.adaptive.enabled", True
        )
        writer.parquet(
            f"{self.data_path}/{write_folder}",
            partitionBy=layout.day_column,
            compression=COMPRESSION,
        )
        return self._days_of(write_folder) if layout.day_column else [write_folder]

    def _days_of(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{entry}"
            for entry in self._folder.names(f"data/{write_folder}")
            if "=" in entry
        ]

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.data_path}/{folder}" for folder in folders]
        if not paths:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.data_path)
        return reader.parquet(*paths).select(*[f"`{name}`" for name in schema.names])

    def _load(self, version: int | None = None) -> _Version:
        version = self.version if version is None else version
        if not version:
            return _Version()
        manifest = json.loads(self._folder.read_text(f"_versions/{version}.json"))
        schema = StructType.fromJson(manifest["schema"])
        layout = TableLayout(**manifest["layout"])
        return _Version(
            version,
            schema,
            manifest["folders"],
            manifest["marks"],
            layout,
            manifest.get("rewrites", 0),
        )

    def _commit(self, snapshot: _Version) -> None:
        manifest = {
            "schema": snapshot.schema.jsonValue(),
            "layout": asdict(snapshot.layout),
            "folders": snapshot.folders,
            "marks": snapshot.marks,
            "rewrites": snapshot.rewrites,
        }
        self._folder.create_text(
            f"_versions/{snapshot.number}.json", json.dumps(manifest)
        )

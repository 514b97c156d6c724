"""Readers that split text files in the landing zone into numbered records.

Files are immutable and named ``<feed>/dt=<date>/<file>``. Lines end with LF or CRLF and empty lines are
skipped. A ``.csv`` file starts with a header. Each remaining line is a record, numbered from 1 within its file.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from io import BufferedReader
from operator import or_
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.frames import literal_frame
from tillmart.sources.feeds import Feed
from tillmart.storage.files import Folder
from tillmart.storage.scratch import materialize

ARCHIVE_NAME = "landing_files.parquet"
ARCHIVE_SCHEMA = "file_path string, arrived_at timestamp, content string"

# Writers use these prefixes for in-progress directories, and Spark's readers ignore files that have them.
HIDDEN_PREFIXES = ("_", ".")


def _explode_lines() -> Column:
    lines = F.array_remove(F.split(F.col("content").cast("string"), r"\r?\n"), "")
    return F.posexplode(lines).alias("position", "record")


def _get_num_partitions(df: DataFrame) -> int:
    """Return an explicit partition count for small but expensive rows, which AQE would otherwise coalesce by size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class LandingZone(ABC):
    """A set of landed files. ``files`` has one row per file, with at least ``file_path`` and ``size_bytes``."""

    files: DataFrame

    def where(self, condition: Column) -> Self:
        """Keep the files that match a condition."""
        return replace(self, files=self.files.where(condition))

    def of(self, feeds: Sequence[Feed]) -> Self:
        """Keep the files that belong to any of the feeds."""
        return self.where(
            reduce(or_, [feed.owns(F.col("file_path")) for feed in feeds])
        )

    def only(self, paths_df: DataFrame) -> Self:
        """Keep the files whose ``file_path`` is in ``paths_df``."""
        return replace(
            self,
            files=self.files.join(
                paths_df.select("file_path"), "file_path", "left_semi"
            ),
        )

    def without(self, paths_df: DataFrame) -> Self:
        """Exclude the files whose ``file_path`` is in ``paths_df``."""
        return replace(
            self,
            files=self.files.join(
                paths_df.select("file_path"), "file_path", "left_anti"
            ),
        )

    def records(self) -> DataFrame:
        """Return ``file_path``, ``record_number`` and the raw ``record`` without its line ending."""
        record_number = F.col("line_number") - F.col("file_path").endswith(".csv").cast(
            "int"
        )
        numbered_df = self._lines().select(
            "file_path", record_number.cast("bigint").alias("record_number"), "record"
        )
        return numbered_df.where(F.col("record_number") > 0)

    @abstractmethod
    def _lines(self) -> DataFrame:
        """Return the non-empty lines as ``file_path``, 1-based ``line_number`` and ``record``."""


@dataclass(frozen=True)
class LandingArchive(LandingZone):
    """Many small files packed into one table, with a ``file_path`` and the full ``content`` in each row."""

    @classmethod
    def from_rows(cls, archive_df: DataFrame) -> Self:
        """Create a landing zone from the rows of an archive table."""
        return cls(
            archive_df.withColumn(
                "size_bytes", F.octet_length("content").cast("bigint")
            )
        )

    def _lines(self) -> DataFrame:
        exploded_df = self.files.select("file_path", _explode_lines())
        # A single row may hold a huge file, so repartition its lines before parsing to avoid skew.
        repartitioned_df = exploded_df.repartition(
            _get_num_partitions(self.files),
            "file_path",
            F.floor(F.col("position") / 1024),
        )
        return repartitioned_df.withColumn("line_number", F.col("position") + 1)


@dataclass(frozen=True)
class LandingFolder(LandingZone):
    """Files under ``root``, listed and read on executors. Large files are split into chunks of ``piece_bytes``."""

    root: str
    piece_bytes: int = 16 << 20

    @classmethod
    def from_listing(cls, listing_df: DataFrame, root: str) -> Self:
        """Create a landing zone from rows of Spark's ``binaryFile`` source, without reading file contents."""
        root = Folder(listing_df.sparkSession, root).path
        relative_path = F.substring("path", len(root) + 2, F.length("path"))
        return cls(
            listing_df.select(
                relative_path.alias("file_path"), F.col("length").alias("size_bytes")
            ),
            root,
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Snapshot a recursive listing of ``root``, parallelized by date partition and skipping hidden directories."""
        folder = Folder(spark, root)
        fs, base_path = folder.for_tasks()

        def list_entries(path: str) -> list:
            entries = fs.get_file_info(FileSelector(path))
            return [
                entry
                for entry in entries
                if entry.is_file or not entry.base_name.startswith(HIDDEN_PREFIXES)
            ]

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                current_level = fs.get_file_info(batch["path"].to_pylist())
                while current_level:
                    if files := [entry for entry in current_level if entry.is_file]:
                        paths = [entry.path[len(base_path) + 1 :] for entry in files]
                        yield pa.record_batch(
                            {
                                "file_path": paths,
                                "size_bytes": [entry.size for entry in files],
                            }
                        )
                    current_level = [
                        child
                        for entry in current_level
                        if not entry.is_file
                        for child in list_entries(entry.path)
                    ]

        partition_paths = [
            (partition.path,)
            for feed in list_entries(base_path)
            for partition in ([feed] if feed.is_file else list_entries(feed.path))
        ]
        listing_df = literal_frame(spark, partition_paths, "path string").mapInArrow(
            list_files, "file_path string, size_bytes bigint"
        )
        return cls(materialize(listing_df), folder.path)

    def spread(self) -> DataFrame:
        """Repartition the file listing by path to distribute the files across tasks."""
        return self.files.repartition(_get_num_partitions(self.files), "file_path")

    def paths(self) -> list[str]:
        """Collect glob-escaped paths for Spark's readers. Limit the listing first, as it is collected to the driver."""
        escaped_path = F.regexp_replace("file_path", r"([\\*?\[\]{}])", r"\\$1")
        return [
            f"{self.root}/{path}"
            for (path,) in self.files.select(escaped_path).collect()
        ]

    def path_of_row(self) -> Column:
        """Return the current row's source ``file_path``, relative to ``root``."""
        decoded_path = F.url_decode(
            F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
        )
        return F.substring(decoded_path, len(self.root) + 2, F.length(decoded_path))

    def _lines(self) -> DataFrame:
        (fs, base_path), chunk_size = (
            Folder(self.files.sparkSession, self.root).for_tasks(),
            self.piece_bytes,
        )

        def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Read the complete lines that start within each chunk's byte range."""
            for chunk in (row for batch in batches for row in batch.to_pylist()):
                with BufferedReader(
                    fs.open_input_file(f"{base_path}/{chunk['file_path']}")
                ) as file:
                    if chunk["start"]:
                        file.seek(chunk["start"] - 1)
                        file.readline()
                    remaining_bytes = chunk["start"] + chunk_size - file.tell()
                    content = (
                        file.read(remaining_bytes - 1) + file.readline()
                        if remaining_bytes > 0
                        else b""
                    )
                yield pa.RecordBatch.from_pylist([{**chunk, "content": content}])

        start_offsets = F.explode(
            F.sequence(F.lit(0), "size_bytes", F.lit(chunk_size))
        ).alias("start")
        chunks = self.files.select("file_path", start_offsets).repartition(
            _get_num_partitions(self.files), "file_path", "start"
        )
        contents = chunks.mapInArrow(
            read_chunks, "file_path string, start bigint, content binary"
        )
        lines = materialize(contents.select("file_path", "start", _explode_lines()))
        cumulative_count = F.sum("count").over(
            Window.partitionBy("file_path").orderBy("start")
        )
        line_offsets = (
            lines.groupBy("file_path", "start")
            .count()
            .withColumn("shift", cumulative_count - F.col("count") + 1)
        )
        return lines.join(line_offsets, ["file_path", "start"]).withColumn(
            "line_number", F.col("position") + F.col("shift")
        )


def open_landing_zone(spark: SparkSession, location: str) -> LandingZone:
    """Open the landing zone at ``location``, using its archive table if present and its files otherwise."""
    if Folder(spark, location).exists(ARCHIVE_NAME):
        return LandingArchive.from_rows(
            spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{location}/{ARCHIVE_NAME}")
        )
    return LandingFolder.open(spark, location)


def extract_feed_name() -> Column:
    """Extract the feed name, which is the top-level directory of ``file_path``."""
    return F.substring_index("file_path", "/", 1)


def has_hidden_name() -> Column:
    """Check whether ``file_path`` names a hidden file, which Spark's batch and streaming readers ignore."""
    return F.left(F.substring_index("file_path", "/", -1), F.lit(1)).isin(
        *HIDDEN_PREFIXES
    )

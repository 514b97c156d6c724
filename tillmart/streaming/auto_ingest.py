"""Exactly-once ingestion of files from all feeds as they arrive."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmart.ingest.arrivals import load_arrivals
from tillmart.ingest.history import LoadHistory
from tillmart.sources.landing import (
    ARCHIVE_NAME,
    ARCHIVE_SCHEMA,
    LandingArchive,
    LandingFolder,
    has_hidden_name,
)
from tillmart.storage.files import Folder
from tillmart.storage.scratch import scratch_scope
from tillmart.streaming.runner import NO_AGE_LIMIT, MicroBatch, StreamSource, start
from tillmart.warehouse import Warehouse

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_auto_ingest(
    landing_dir: str,
    warehouse: Warehouse,
    interval: timedelta | None = timedelta(minutes=1),
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Start a stream that ingests existing and new text and Parquet files from a landing zone, skipping bad files.

    The load history makes batch replays idempotent and lets this job run after a bulk backfill. Spark's file source
    ignores empty and hidden files, so those are listed separately at startup and in every batch.
    """
    spark = warehouse.spark

    def list_hidden_or_empty_files() -> LandingFolder:
        return LandingFolder.open(spark, landing_dir).where(
            has_hidden_name() | (F.col("size_bytes") == 0)
        )

    def load_archived_files(batch: MicroBatch) -> None:
        load_arrivals(LandingArchive.from_rows(batch.rows), warehouse)

    def load_listed_files(batch: MicroBatch) -> None:
        discovered = LandingFolder.from_listing(
            batch.rows.where(F.col("length") > 0), landing_dir
        )
        load_arrivals(
            replace(
                discovered,
                files=discovered.files.union(list_hidden_or_empty_files().files),
            ),
            warehouse,
        )

    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **NO_AGE_LIMIT
    )
    if Folder(spark, landing_dir).exists(ARCHIVE_NAME):
        # Use a glob so that the path can match either a single file or a folder.
        archive_df = reader.schema(ARCHIVE_SCHEMA).parquet(
            f"{landing_dir}/{{{ARCHIVE_NAME}}}"
        )
        return start(
            "auto_ingest",
            StreamSource(archive_df),
            warehouse,
            load_archived_files,
            interval,
        )
    with scratch_scope(spark):
        load_arrivals(list_hidden_or_empty_files(), warehouse)
    listing_df = (
        reader.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    return start(
        "auto_ingest",
        StreamSource(listing_df.select("path", "length")),
        warehouse,
        load_listed_files,
        interval,
    )


def landing_auto_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every landed file of the text feeds and return the load history."""
    warehouse = Warehouse.scratch(spark)
    start_auto_ingest(data_dir, warehouse, interval=None).awaitTermination()
    history_df = LoadHistory(warehouse).read()
    return history_df.select(
        "feed",
        "file_path",
        "status",
        "rows_parsed",
        "rows_loaded",
        "error_count",
        "first_error_row",
    )

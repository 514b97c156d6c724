"""Load jobs for the CSV and JSON feeds: incremental loads, bounded backfills, dry runs and error policy comparisons."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.concurrency import run_concurrently
from tillmart.frames import union_all
from tillmart.functions.values import file_date
from tillmart.ingest.history import LOADED
from tillmart.ingest.loader import (
    POLICIES,
    SKIP_FILE,
    ErrorPolicy,
    LoadAborted,
    RawLoader,
)
from tillmart.operators.ranking import with_exclusive_running_total
from tillmart.sources.feeds import CSV_FEEDS, JSON_FEEDS, POS_SALES, TEXT_FEEDS, Feed
from tillmart.sources.landing import LandingZone, extract_feed_name, open_landing_zone
from tillmart.sources.records import checked_records
from tillmart.storage.scratch import materialize, materialized
from tillmart.warehouse import Warehouse

log = logging.getLogger(__name__)


def _limit_by_size(landing: LandingZone, max_bytes: int) -> LandingZone:
    """Select each feed's files in path order while the preceding files total at most ``max_bytes``."""
    file_sizes = landing.files.select(
        extract_feed_name().alias("feed"), "file_path", "size_bytes"
    )
    cumulative_sizes = with_exclusive_running_total(
        file_sizes, ["feed"], ["file_path"], "size_bytes", "bytes_before"
    )
    return landing.only(
        materialize(cumulative_sizes.where(F.col("bytes_before") <= max_bytes))
    )


def load_files(
    landing_dir: str,
    target: Warehouse,
    feeds: Sequence[Feed] = TEXT_FEEDS,
    *,
    policy: ErrorPolicy = SKIP_FILE,
    pattern: str | None = None,
    files: Sequence[str] | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Incrementally load the feeds' landed files into the target and return its load history.

    ``pattern`` is a regex matched anywhere in the path, ``files`` is an explicit list of paths, and ``max_bytes``
    is a size limit per feed. Previously loaded files do not count towards it, so a rerun resumes a backfill.
    """
    loader = RawLoader(target, policy)
    landing = open_landing_zone(target.spark, landing_dir).of(feeds)
    if pattern is not None:
        landing = landing.where(F.col("file_path").rlike(pattern))
    if files is not None:
        landing = landing.where(F.col("file_path").isin(list(files)))
    if max_bytes is not None:
        landing = _limit_by_size(loader.history.unseen(landing), max_bytes)
    loader.load(landing, feeds)
    return loader.history.read()


def find_validation_errors(
    landing: LandingZone, feeds: Sequence[Feed] = CSV_FEEDS
) -> DataFrame:
    """Return every validation error with its file, record and column. Nothing is loaded or marked as loaded."""
    return checked_records(landing, feeds).select(
        "file_path", "record_number", F.inline("errors")
    )


def pos_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed POS sales files and return the raw table. Files with any invalid record are rejected."""
    target = Warehouse.scratch(spark)
    load_files(data_dir, target, [POS_SALES])
    loaded_df = (
        target.table(POS_SALES.table)
        .read()
        .withColumn("file_date", file_date("_file_name"))
    )
    return loaded_df.select(
        *POS_SALES.columns, "file_date", "_file_name", "_file_row_number"
    )


def json_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four JSON feeds and return the union of their raw tables, with documents unmodified."""
    target = Warehouse.scratch(spark)
    load_files(data_dir, target, JSON_FEEDS)
    return union_all(
        target.table(feed.table)
        .read()
        .select(F.lit(feed.name).alias("feed"), "_file_name", "_file_row_number", "v")
        for feed in JSON_FEEDS
    )


def raw_bulk_backfill(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "/dt=2026-01-0[1-3]/",
    max_bytes: int = 1_000_000_000,
) -> DataFrame:
    """Run a size-limited backfill of the matching paths and return file, byte and row counts per feed and day."""
    history = load_files(
        data_dir, Warehouse.scratch(spark), pattern=pattern, max_bytes=max_bytes
    )
    return history.groupBy("feed", file_date("file_path").alias("file_date")).agg(
        F.count("*").alias("files_taken"),
        F.sum("size_bytes").alias("bytes_taken"),
        F.count_if(F.col("status") == LOADED).alias("files_loaded"),
        F.sum("rows_loaded").alias("rows_loaded"),
    )


def failed_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load and report the feeds and days with rejected files, including the number of rows not loaded."""
    is_failed = F.col("status") != LOADED
    return (
        load_files(data_dir, Warehouse.scratch(spark))
        .groupBy("feed", file_date("file_path").alias("file_date"))
        .agg(
            F.count("*").alias("files"),
            F.count_if(is_failed).alias("failed_files"),
            F.sum("error_count").alias("bad_records"),
            F.sum(F.col("rows_parsed") - F.col("rows_loaded")).alias("rows_held_back"),
        )
        .where(F.col("failed_files") > 0)
    )


def load_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors from a dry run over the landed CSV feeds."""
    return find_validation_errors(open_landing_zone(spark, data_dir))


def load_error_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare error policies by loading the landed sales files into a separate target for each policy."""
    landing = open_landing_zone(spark, data_dir).of([POS_SALES])

    def load_with_policy(policy: ErrorPolicy, records: DataFrame) -> DataFrame:
        loader = RawLoader(Warehouse.scratch(spark), policy)
        try:
            loader.store(landing.files, records, [POS_SALES])
            outcomes = loader.history.read()
        except LoadAborted as exc:
            log.error("%s loaded nothing: %s", policy.name, exc)
            outcomes = exc.outcomes
        return outcomes.withColumn("policy", F.lit(policy.name))

    with materialized(checked_records(landing, [POS_SALES])) as checked_df:
        results = run_concurrently(
            spark,
            *[
                partial(load_with_policy, policy, checked_df)
                for policy in POLICIES.values()
            ],
        )
    return union_all(results).select(
        "policy", "file_path", "rows_parsed", "error_count", "rows_loaded", "status"
    )

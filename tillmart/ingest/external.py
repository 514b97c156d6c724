"""Query landed CSV files in place as external tables, without loading them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.money import EXACT_AMOUNT, raw_line_net
from tillmart.functions.values import file_date
from tillmart.sources.feeds import CSV_FEEDS, POS_SALES, Feed
from tillmart.sources.landing import LandingZone, open_landing_zone
from tillmart.sources.records import typed_columns, with_fields


class ExternalTable:
    """An external table over a feed's files, partitioned by the date in their paths.

    Parsing is permissive: every record produces a row, and missing or malformed values become null.
    """

    def __init__(self, landing: LandingZone, feed: Feed):
        self._landing = landing.of([feed])
        self._feed = feed

    def days(self) -> list[date]:
        """Return the partition dates in ascending order, using only the file paths."""
        return sorted(
            day
            for (day,) in self._landing.files.select(file_date("file_path"))
            .distinct()
            .collect()
            if day
        )

    def read(self, *days: date) -> DataFrame:
        """Read the given date partitions with a ``file_date`` column. Other partitions are pruned before parsing."""
        records = with_fields(
            self._landing.where(file_date("file_path").isin(list(days))).records(),
            lenient=True,
        )
        return records.select(
            file_date("file_path").alias("file_date"), *typed_columns(self._feed)
        )

    def read_latest(self) -> DataFrame:
        """Read the latest non-empty partition."""
        partitions = (self.read(day) for day in reversed(self.days()))
        return next((df for df in partitions if not df.isEmpty()), None) or self.read()


def external_sales_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest day's net sales per store directly from the landed files."""
    sales_lines = ExternalTable(
        open_landing_zone(spark, data_dir), POS_SALES
    ).read_latest()
    return sales_lines.groupBy(
        F.col("file_date").alias("business_date"), "store_id"
    ).agg(
        F.count("*").alias("records"),
        F.sum(raw_line_net()).cast(EXACT_AMOUNT).alias("net_sales"),
    )


def landed_csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed CSV records as untyped positional fields, for inspecting files before loading."""
    records = with_fields(open_landing_zone(spark, data_dir).of(CSV_FEEDS).records())
    return records.select(
        "file_path",
        file_date("file_path").alias("file_date"),
        "record_number",
        "fields",
    )

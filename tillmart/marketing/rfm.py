"""Segment loyalty customers by recency, frequency and monetary value (RFM)."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import get_max_value
from tillmart.functions.money import EXACT_AMOUNT, raw_line_net, rounded_ratio
from tillmart.functions.times import to_local_date
from tillmart.operators.ranking import tile, with_global_row_number
from tillmart.sources.raw import RawTables
from tillmart.storage.scratch import materialize
from tillmart.warehouse import Warehouse

log = logging.getLogger(__name__)

SEGMENTS_TABLE = "rfm_segments"


def _assign_segment() -> Column:
    recency = F.col("r")
    frequency = F.col("f")
    monetary = F.col("m")
    return (
        F.when(F.least(recency, frequency, monetary) >= 4, "Champions")
        .when((recency <= 2) & (monetary >= 4), "At risk - high value")
        .when((recency >= 4) & (frequency <= 2), "New / promising")
        .when(recency <= 2, "Hibernating")
        .otherwise("Loyal / needs attention")
    )


def compute_rfm_scores(raw_lines: DataFrame) -> DataFrame:
    """Return the RFM quintiles and segment for each loyalty ID, exactly as it appears in the raw sales lines."""
    card_metrics = materialize(
        raw_lines.where(F.col("loyalty_id").isNotNull())
        .groupBy("loyalty_id")
        .agg(
            F.max(to_local_date("sold_at")).alias("last_day"),
            F.count_distinct("transaction_id").alias("frequency"),
            F.sum(raw_line_net()).cast(EXACT_AMOUNT).alias("monetary"),
        )
    )
    as_of = F.lit(get_max_value(card_metrics, "last_day")).cast("date")

    # Unpivot to one row per card and measure so that a single distributed sort produces all three rankings.
    measures = {
        "r": F.unix_date("last_day"),
        "f": F.col("frequency"),
        "m": F.col("monetary"),
    }
    values = F.array(*[value.cast(EXACT_AMOUNT) for value in measures.values()])
    unpivoted = card_metrics.select("*", F.posexplode(values).alias("measure", "value"))
    ranked = with_global_row_number(
        unpivoted,
        ["measure", F.asc_nulls_first("value"), "loyalty_id"],
        "position",
        count="entries",
    )
    card_count = F.floor(F.col("entries") / len(measures))
    quintile = tile(F.col("position") - F.col("measure") * card_count, card_count, 5)
    return (
        ranked.groupBy(*card_metrics.columns)
        .agg(
            *[
                F.max(F.when(F.col("measure") == index, quintile)).alias(name)
                for index, name in enumerate(measures)
            ]
        )
        .select(
            "loyalty_id",
            F.datediff(as_of, "last_day").alias("recency_days"),
            "frequency",
            "monetary",
            *measures,
            _assign_segment().alias("segment"),
            as_of.alias("as_of_date"),
        )
    )


def publish_segments(
    raw_lines: DataFrame, warehouse: Warehouse, table_name: str = SEGMENTS_TABLE
) -> DataFrame:
    """Overwrite the table with recomputed segments, and log the customer count and as-of date."""
    segments = warehouse.publish(table_name, compute_rfm_scores(raw_lines))
    log.info(
        "scored %s customers as of %s",
        *segments.agg(F.count("*"), F.max("as_of_date")).first(),
    )
    return segments


def segment_summary(segments: DataFrame) -> DataFrame:
    """Return the customer count, total spend and average spend per segment."""
    return segments.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.sum("monetary").cast(EXACT_AMOUNT).alias("total_spend"),
        rounded_ratio(
            F.sum("monetary").cast(EXACT_AMOUNT), F.count("monetary"), 2
        ).alias("avg_spend"),
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM quintiles and marketing segment for every loyalty card."""
    return publish_segments(
        RawTables(spark, data_dir)["pos_sales_lines"], Warehouse.scratch(spark)
    )

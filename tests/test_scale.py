"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from tillmart.marts.staging import stage_pos_lines
from tillmart.operators.lookups import lookup_join
from tillmart.plans import staging
from tillmart.plans.models import Models
from tillmart.storage.table import TableLayout, clustered


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_staging_deduplicates_before_shuffle_and_prunes_unused_columns(
    spark, sample, plan_of
):
    plan = plan_of(
        Models.from_raw(spark, sample).staged(staging.POS_LINES).select("sku")
    )
    assert "row_number(), 1, Partial" in plan
    assert "unit_price" not in plan


def test_filters_on_json_fields_do_not_reparse_json(spark, sample, plan_of):
    events_df = Models.from_raw(spark, sample).staged(staging.WEB_EVENTS)
    filtered_df = events_df.where(
        F.col("event_id").startswith("E") & F.col("event_ts").isNotNull()
    )
    from_json_lines = [
        line for line in plan_of(filtered_df).splitlines() if "from_json" in line
    ]
    assert ["WHEN _in_doubt" in line for line in from_json_lines] == [False, True]


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    joined_df = (
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("count"), F.sum("id"))
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_staging_is_lazy_and_uses_one_scan_and_one_shuffle(spark, sample, plan_of):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    initial_job_ids = set(get_job_ids())
    nodes = re.findall(
        r"^\(\d+\) (Scan|Exchange)",
        plan_of(stage_pos_lines(spark, sample)),
        re.MULTILINE,
    )
    assert nodes == ["Scan", "Exchange"] and set(get_job_ids()) <= initial_job_ids


def test_clustering_by_date_avoids_range_partition_sampling(spark, sample, plan_of):
    sales_df = Models.from_raw(spark, sample).sales("sale_date", "store_id")
    assert "rangepartitioning" not in plan_of(
        clustered(sales_df, TableLayout("sale_date", ["store_id"]))
    )

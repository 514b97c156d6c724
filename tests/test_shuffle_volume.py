"""Tests for job shuffle volume and stored output. All sales and customer data is synthetic."""

from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.builders import customer, day, line, raw_rows, make_raw_tables
from tests.support import rows_of
from tillmart.concurrency import run_concurrently
from tillmart.defaults import RUN_TIME
from tillmart.frames import literal_frame
from tillmart.functions.keys import hash_key
from tillmart.governance.sql_access import query_as_role
from tillmart.marts.sales import SALES_FACT, lines_sold_between, refresh_sales_fact
from tillmart.marts.seed_lists import reload_seed_lists
from tillmart.operators.sieve import KeyBloomFilter
from tillmart.operators.time_joins import SplitHistory
from tillmart.plans import staging
from tillmart.plans.dimensions import with_tier
from tillmart.plans.models import Models
from tillmart.quality.checks import run_checks, unique, unique_non_null_key
from tillmart.sources.seeds import DEFAULT_SEED_DIR
from tillmart.storage.merge import upsert
from tillmart.storage.packing import ColumnEncoding
from tillmart.warehouse import Warehouse

LINE_COUNT = 20_000


@contextmanager
def shuffles(spark):
    """Yield shuffle write metrics for jobs run in the block. ``rows`` and ``bytes`` are set on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write one day of anonymous sales in which 1% of lines are duplicated and 1% have a promotion."""
    raw_dir = tmp_path_factory.mktemp("raw")
    tables = make_raw_tables(
        spark, pos_sales_lines=[line("T")], crm_customer_docs=[customer()]
    ).tables
    transaction_no = F.col("id") % LINE_COUNT
    overrides = {
        "transaction_id": F.format_string("T-S001-20250901-%05d", transaction_no),
        "promo_code": F.when(transaction_no % 100 == 0, "FLASH25"),
        "_file_row_number": F.col("id"),
    }
    lines_df = spark.range(LINE_COUNT + LINE_COUNT // 100).crossJoin(
        tables["pos_sales_lines"]
    )
    for name, df in (
        tables | {"pos_sales_lines": lines_df.withColumns(overrides).drop("id")}
    ).items():
        df.write.parquet(str(raw_dir / f"{name}.parquet"))
    return str(raw_dir)


@pytest.fixture
def models(spark, data_dir, configure):
    """Return models with automatic broadcast joins disabled to simulate large dimensions."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    return Models.from_raw(spark, data_dir)


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    return refresh_sales_fact(
        Models.from_raw(spark, data_dir), Warehouse.scratch(spark), RUN_TIME
    )


def test_column_encoding_round_trip_is_lossless(spark):
    digest = "0cc175b9c0f1b6a831c399e269772661"
    values = [
        digest,
        digest.upper(),
        digest[:16],
        digest[1:],
        "0" * 32,
        "z" * 32,
        "é" * 16,
        "-1",
        "",
        None,
    ]
    records = [(name, value, value) for name in ("a", "b", None) for value in values]
    df = literal_frame(
        spark, records, "name string, own string, other string"
    ).withMetadata("own", {"tag": "id"})
    encoding = ColumnEncoding(
        lambda: {"own": hash_key("name")}, ["name"], digests=["other"]
    )
    for input_df in (df, df.drop("name"), df.withColumn("own", F.lit(1))):
        decoded_df = encoding.through(
            input_df, lambda encoded_df: encoded_df.repartition(3), ()
        )
        assert (
            rows_of(decoded_df) == rows_of(input_df)
            and decoded_df.dtypes == input_df.dtypes
        )
        assert decoded_df.schema["own"].metadata == input_df.schema["own"].metadata


def test_fact_write_shuffles_fewer_bytes_than_its_key_column(spark, fact, warehouse):
    with shuffles(spark) as shuffled:
        warehouse.table(SALES_FACT).overwrite(fact)
    assert 0 < shuffled.bytes < 32 * LINE_COUNT
    assert rows_of(warehouse.table(SALES_FACT).read()) == rows_of(fact)


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(spark, words):
    df = spark.range(1000).withColumn("key", F.nullif(F.col("id") % 950, F.lit(0)))
    matched, unmatched = (
        rows_of(split_df, "id")
        for split_df in KeyBloomFilter.of_repeats(df, ["key"], words).split(df)
    )
    assert {(n,) for n in (*range(50), *range(950, 1000))} <= set(matched)
    assert sorted(matched + unmatched) == rows_of(df, "id")


def test_pos_lines_are_shared_across_threads_and_shuffle_only_duplicates(spark, models):
    first_df, second_df = run_concurrently(
        spark, lambda: models.pos_lines, lambda: models.pos_lines
    )
    with shuffles(spark) as shuffled:
        staged_rows = rows_of(first_df)
    assert first_df is second_df and shuffled.rows < LINE_COUNT / 10
    assert staged_rows == rows_of(models.staged(staging.POS_LINES))


def test_uniqueness_check_does_not_shuffle_full_keys(spark, fact):
    with shuffles(spark) as shuffled:
        (result,) = run_checks({"fact": [unique("sales_line_key")]}, {"fact": fact})
    assert result.failures == 0 and shuffled.bytes < 16 * LINE_COUNT


def test_hash_collisions_are_not_counted_as_duplicates(spark):
    df = literal_frame(
        spark, [(1, None), (None, 1), (2, 2), (2, 2), (3, 3)], "a int, b int"
    )
    colliding_df = df.where("a IS NULL OR b IS NULL").select(
        F.array("a", "b").alias("pair")
    )
    suite = {
        "rows": [unique_non_null_key("a", "b"), unique("a", "b")],
        "alike": [unique("pair")],
    }
    assert [
        result.failures
        for result in run_checks(suite, {"rows": df, "alike": colliding_df})
    ] == [3, 1, 0]


def test_promotion_seed_change_rewrites_stored_lines_only_once(
    spark, models, fact, warehouse, tmp_path
):
    warehouse.table(SALES_FACT).overwrite(fact)
    for name in ("promotions.csv", "channels.csv"):
        (tmp_path / name).write_text(
            (DEFAULT_SEED_DIR / name).read_text().replace("FLASH25,", "FLASH30,")
        )
    with shuffles(spark) as shuffled:
        reload_seed_lists(str(tmp_path), models.raw, warehouse, RUN_TIME)
    assert shuffled.rows < 2.2 * LINE_COUNT
    expected_df = fact.withColumn("promotion_sk", hash_key(F.lit("NONE")))
    assert (
        rows_of(warehouse.table(SALES_FACT).read())
        == rows_of(expected_df)
        != rows_of(fact)
    )


def test_tier_lookup_spreads_anonymous_sales_across_partitions(
    models, fact, many_tasks
):
    tiered_df = with_tier(fact, models.customer_versions)
    partition_sizes = [
        size
        for (size,) in rows_of(
            tiered_df.groupBy(F.spark_partition_id(), "loyalty_tier").count(), "count"
        )
    ]
    assert sum(partition_sizes) == LINE_COUNT and max(partition_sizes) < LINE_COUNT / 5


def test_upsert_joins_only_candidate_target_rows(spark, models, fact, warehouse):
    table = warehouse.table(SALES_FACT)
    is_late = F.col("transaction_id").endswith("00")
    table.overwrite(fact)
    corrected_df = fact.withColumn("sku", F.when(is_late, "B").otherwise(F.col("sku")))
    with shuffles(spark) as shuffled:
        upsert(
            table,
            corrected_df.where(is_late),
            SALES_FACT.key,
            locator=SALES_FACT.locator,
        )
    assert shuffled.rows < 1.2 * LINE_COUNT
    assert rows_of(table.read()) == rows_of(corrected_df)


def test_date_range_filter_does_not_shuffle_out_of_range_lines(spark, models):
    in_range_id = "T-S001-20250901-00001"
    out_of_range_id = "T-S001-20250901-00002"
    duplicates = [
        line(in_range_id, "09-05 10:00", _loaded_at="09-06"),
        line(out_of_range_id, "09-05 10:00", _loaded_at="09-01"),
    ]
    lines_df = models.raw["pos_sales_lines"].unionByName(
        raw_rows(spark, "pos_sales_lines", duplicates)
    )
    with shuffles(spark) as shuffled:
        actual_df = lines_sold_between(
            lines_df, models.raw["ecom_order_lines"], day("09-05"), day("09-05")
        )
        assert rows_of(actual_df, "transaction_id") == [(in_range_id,)]
    assert shuffled.rows < LINE_COUNT / 100


def test_sql_on_staged_lines_shuffles_only_duplicates(spark, models, warehouse):
    warehouse.publish("pos_sales_lines", models.raw["pos_sales_lines"])
    result_df = query_as_role(
        warehouse,
        "FR_DATA_SCIENTIST",
        "SELECT count(*) AS n, sum(quantity) AS q FROM stage_pos_lines",
    )
    with shuffles(spark) as shuffled:
        assert result_df.first() == (LINE_COUNT, LINE_COUNT)
    assert shuffled.rows < LINE_COUNT / 10


def test_customer_lookup_does_not_shuffle_anonymous_lines(spark, models):
    sales_df = models.sales("customer_id", "customer_sk")
    with shuffles(spark) as shuffled:
        assert rows_of(sales_df) == [("-1", "-1")] * LINE_COUNT
    assert shuffled.rows < LINE_COUNT / 10


@pytest.mark.parametrize("limit", [0, 2, 4])
def test_skew_aware_lookup_skips_shuffle_only_for_hot_keys(spark, models, limit):
    costs = [("A", "01-01", 1), ("A", "08-01", 2), ("B", "01-01", 3), ("B", "10-01", 4)]
    products = [
        {"sku": sku, "updated_at": updated_at, "unit_cost": cost}
        for sku, updated_at, cost in costs
    ]
    rare_lines_df = raw_rows(
        spark,
        "pos_sales_lines",
        [line(f"T-{sku}", sku=sku) for sku in ("B", "C", None)],
    )
    models.raw.tables["erp_products"] = raw_rows(spark, "erp_products", products)
    models.raw.tables["pos_sales_lines"] = models.raw["pos_sales_lines"].unionByName(
        rare_lines_df
    )
    models.product_lookup = SplitHistory(
        models.product_history, models.raw["pos_sales_lines"], limit
    )
    sales_df = models.sales("sku", "cost_amount")
    with shuffles(spark) as shuffled:
        assert rows_of(sales_df) == [
            (None, 0),
            *[("A", 2)] * LINE_COUNT,
            ("B", 3),
            ("C", 0),
        ]
    assert (shuffled.rows < LINE_COUNT / 10) == (limit > 0)

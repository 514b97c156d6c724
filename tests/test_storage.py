"""Tests for table storage, merge operations and scratch storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.builders import day
from tests.support import rows_of
from tillmart.frames import literal_frame
from tillmart.functions.keys import receipt_day
from tillmart.quality.checks import CheckFailedError, primary_key
from tillmart.storage import scratch
from tillmart.storage.merge import delete_where, insert_missing, update_where, upsert
from tillmart.storage.table import SchemaError
from tillmart.warehouse import TableSpec

BY_DAY_SPEC = TableSpec(
    "by_day",
    key=("key",),
    day_column="day",
    cluster_by=("key",),
    checks=primary_key("key"),
)
INITIAL_ROWS = [("a", day("09-01"), 1), ("b", day("09-02"), 2), ("c", None, 3)]


@pytest.fixture
def frame(spark):
    return lambda rows: literal_frame(spark, rows, "key string, day date, value int")


@pytest.fixture
def table(warehouse, frame):
    warehouse.publish(BY_DAY_SPEC, frame(INITIAL_ROWS))
    return warehouse.table(BY_DAY_SPEC)


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(table, frame):
    unaffected_folders = [
        folder for folder in table.data_folders() if folder.endswith("2025-09-02")
    ]
    upsert(
        table,
        frame([("a", day("09-03"), 10), ("c", day("09-03"), 30), ("d", None, 40)]),
        ["key"],
    )
    assert rows_of(table.read()) == [
        ("a", day("09-03"), 10),
        INITIAL_ROWS[1],
        ("c", day("09-03"), 30),
        ("d", None, 40),
    ]
    assert unaffected_folders[0] in table.data_folders()
    assert table.days_changed_since(1) == {"2025-09-01", "2025-09-03", None}
    assert len(table.superseded_folders()) == 2


def test_merge_with_locator_pruning_matches_rows_that_change_partition(
    warehouse, frame
):
    def make_df_with_locator(rows):
        return frame(rows).withColumn("printed", receipt_day("key"))

    spec = replace(BY_DAY_SPEC, locator="printed")
    keys = ["T-20250901-1", "T-20250902-1", "T-20250231-1", "no date"]
    warehouse.publish(
        spec, make_df_with_locator([(key, day("09-01"), 1) for key in keys])
    )
    merged = warehouse.merge(
        spec, make_df_with_locator([(key, day("09-09"), 2) for key in keys[1:]])
    )
    assert rows_of(merged, "key", "value") == sorted(
        zip(keys, [1, 2, 2, 2], strict=True)
    )


def test_upsert_with_newest_by_keeps_newer_target_rows(table, frame):
    upsert(
        table,
        frame([("a", day("09-05"), 0), ("b", day("09-05"), 9)]),
        ["key"],
        newest_by=["value"],
    )
    assert rows_of(table.read()) == [
        INITIAL_ROWS[0],
        ("b", day("09-05"), 9),
        INITIAL_ROWS[2],
    ]


def test_insert_missing_skips_commit_for_existing_keys(table, frame):
    insert_missing(table, frame([("a", None, 7), (None, None, 8)]), ["key"])
    insert_missing(table, frame([(None, None, 9)]), ["key"])
    assert (table.version, rows_of(table.read())) == (
        2,
        [(None, None, 8), *INITIAL_ROWS],
    )


def test_updates_and_deletes_can_be_rolled_back(table):
    original = table.read()
    update_where(
        table, F.col("key") == "a", {"value": F.lit(0), "note": F.lit("reset")}
    )
    delete_where(table, F.col("day") > day("09-01"))
    assert rows_of(table.read()) == [
        ("a", day("09-01"), 0, "reset"),
        ("c", None, 3, None),
    ]
    table.overwrite(original)
    assert (table.version, rows_of(table.read())) == (4, INITIAL_ROWS)
    assert table.rewrites == 3


def test_failed_write_or_check_leaves_table_unchanged(warehouse, table, frame):
    with pytest.raises(CheckFailedError, match="unique"):
        warehouse.publish(BY_DAY_SPEC, frame([("x", None, 1), ("x", None, 2)]))
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(
            table.read().withColumn("value", F.raise_error("stopped").cast("int")),
            {"batch": 1},
        )
    assert (rows_of(table.read()), table.mark("batch")) == (INITIAL_ROWS, None)


def test_concurrent_write_conflict_rejects_second_commit(table, frame):
    with pytest.raises(FileExistsError):
        table.overwrite(
            frame([("slow", None, 1)]),
            audit=lambda _: table.overwrite(frame([("fast", None, 1)])),
        )
    assert rows_of(table.read(), "key") == [("fast",)]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(
        literal_frame(
            spark, [("web", None, "d")], "origin string, DAY date, KEY string"
        )
    )
    assert rows_of(table.read())[2:] == [("c", None, 3, None), ("d", None, None, "web")]
    with pytest.raises(SchemaError, match="value changes from int to string"):
        table.append(
            literal_frame(
                spark, [("e", None, "1")], "key string, day date, value string"
            )
        )


@pytest.mark.parametrize(
    "schema", ["b int, a string", "a string, b bigint", "a string"]
)
def test_declared_schema_is_enforced(spark, warehouse, schema):
    with pytest.raises(SchemaError):
        warehouse.publish(
            TableSpec("strict", columns={"a": "string", "b": "int"}),
            literal_frame(spark, [], schema),
        )
    assert not warehouse.table("strict").exists


def test_compaction_preserves_rows_and_partitioning_and_counts_as_rewrite(
    warehouse, table, frame
):
    table.append(frame([("d", day("09-01"), 4)]))
    rows = rows_of(table.read())
    folders = set(table.data_folders())
    for _ in range(2):
        warehouse.table(BY_DAY_SPEC.name).compact()
    assert (table.version, rows_of(table.read())) == (3, rows)
    assert [
        folder.rpartition("/")[2] for folder in set(table.data_folders()) - folders
    ] == ["day=2025-09-01"]
    assert table.rewrites == 1


def test_empty_table_preserves_schema(warehouse, frame):
    published = warehouse.publish(BY_DAY_SPEC, frame([]))
    assert (published.dtypes, published.count()) == (frame([]).dtypes, 0)


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3
    assert scoped_file.is_relative_to(
        scratch.get_checkpoint_folder(spark).removeprefix("file:")
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(cluster)


def test_large_partition_is_split_across_files_with_many_shuffle_partitions(
    spark, warehouse, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    df = spark.range(0, 40_000, 1, 4).selectExpr(
        "string(id) AS key", "DATE '2025-09-01' AS day"
    )
    assert len(warehouse.publish(BY_DAY_SPEC, df).inputFiles()) > 1

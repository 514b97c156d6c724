"""Test ingestion from on-disk landing directories. All corrupt files are synthetic."""

from dataclasses import replace
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    SALES_HEADER,
    day,
    write_landing_file,
    raw_rows,
    make_sales_record,
)
from tests.support import rows_of
from tillmart.ingest import documents
from tillmart.ingest.external import external_sales_latest_day
from tillmart.ingest.text_feeds import load_files, find_validation_errors
from tillmart.sources.feeds import POS_SALES, REVIEWS
from tillmart.sources.landing import open_landing_zone
from tillmart.storage.table import Table

PARTITION_PATH = "pos_sales/dt=2025-09-01"


@pytest.fixture
def landing(tmp_path):
    root = tmp_path / "landing zone"
    valid_records = [make_sales_record(f"T{i}") for i in range(9)]
    write_landing_file(
        root,
        f"{PARTITION_PATH}/clean [1]+50%.csv",
        SALES_HEADER,
        valid_records[0],
        "",
        valid_records[1],
        "",
        ending="\r\n",
    )
    write_landing_file(root, f"{PARTITION_PATH}/empty.csv", SALES_HEADER)
    write_landing_file(
        root,
        f"{PARTITION_PATH}/one_in_ten.csv",
        SALES_HEADER,
        *valid_records,
        make_sales_record("T9", qty="two"),
    )
    write_landing_file(
        root,
        f"{PARTITION_PATH}/two_in_three.csv",
        SALES_HEADER,
        valid_records[0],
        "T1,1",
        make_sales_record("T2", "x", "2025-02-30 10:00:00"),
    )
    write_landing_file(
        root, f"{PARTITION_PATH}/unfinished.csv.tmp", SALES_HEADER, valid_records[0]
    )
    return root


def count_loaded_rows(warehouse) -> int:
    return warehouse.table(POS_SALES.table).read().count()


def test_rerun_loads_only_new_files(landing, warehouse):
    load_files(str(landing), warehouse, [POS_SALES])
    load_files(str(landing), warehouse, [POS_SALES])
    assert warehouse.table(POS_SALES.table).version == 1
    write_landing_file(
        landing, f"{PARTITION_PATH}/late.csv", SALES_HEADER, make_sales_record("T0")
    )
    load_files(str(landing), warehouse, [POS_SALES])
    assert rows_of(
        warehouse.table(POS_SALES.table).read(),
        "_file_name",
        "_file_row_number",
        "tender_type",
    ) == [
        (f"{PARTITION_PATH}/clean [1]+50%.csv", 1, "CASH"),
        (f"{PARTITION_PATH}/clean [1]+50%.csv", 2, "CASH"),
        (f"{PARTITION_PATH}/late.csv", 1, "CASH"),
    ]


def test_load_interrupted_between_tables_resumes_without_loss_or_duplicates(
    landing, warehouse, monkeypatch
):
    write_landing_file(
        landing, "reviews/dt=2025-09-01/reviews.json", '{"review_id": "R1"}', "[]"
    )
    original_append = Table.append

    def fail_on_reviews_append(table, *args):
        if table.path.endswith(REVIEWS.table):
            raise InterruptedError
        original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_reviews_append)
        load_files(str(landing), warehouse, [POS_SALES, REVIEWS])
    assert load_files(str(landing), warehouse, [POS_SALES, REVIEWS]).count() == 5
    assert (
        count_loaded_rows(warehouse),
        warehouse.table(REVIEWS.table).read().count(),
    ) == (2, 2)


@pytest.mark.parametrize("piece_bytes", [37, 4096])
def test_record_numbers_are_preserved_across_file_splits(spark, tmp_path, piece_bytes):
    write_landing_file(
        tmp_path,
        f"{PARTITION_PATH}/large.csv",
        SALES_HEADER,
        *(make_sales_record(str(i)) + "\n" for i in range(1, 1001)),
    )
    landing_zone = replace(
        open_landing_zone(spark, str(tmp_path)), piece_bytes=piece_bytes
    )
    records = rows_of(landing_zone.records(), "record_number", "record")
    assert records == [(i, make_sales_record(str(i))) for i in range(1, 1001)]


def test_backfill_stops_after_exceeding_max_bytes_and_resumes_on_rerun(
    tmp_path, warehouse
):
    root = tmp_path / "landing"
    for i in range(1, 6):
        write_landing_file(
            root,
            f"pos_sales/dt=2025-09-0{i}/store.csv",
            SALES_HEADER,
            make_sales_record(f"T{i}"),
        )
    file_size = (root / PARTITION_PATH / "store.csv").stat().st_size
    for expected in (2, 3):
        load_files(
            str(root),
            warehouse,
            [POS_SALES],
            pattern="dt=2025-09-0[1-3]",
            max_bytes=file_size,
        )
        assert count_loaded_rows(warehouse) == expected
    load_files(
        str(root), warehouse, [POS_SALES], files=["pos_sales/dt=2025-09-05/store.csv"]
    )
    assert count_loaded_rows(warehouse) == 4


def test_dry_run_reports_every_invalid_field(spark, landing):
    assert [
        error[1:]
        for error in rows_of(
            find_validation_errors(open_landing_zone(spark, str(landing)))
        )
    ] == [
        (10, "qty", "BAD_VALUE", "two"),
        (2, "*", "FIELD_COUNT", None),
        (3, "qty", "BAD_VALUE", "x"),
        (3, "sold_at", "BAD_VALUE", "2025-02-30 10:00:00"),
    ]


def test_external_query_reads_latest_non_empty_partition(spark, landing):
    write_landing_file(landing, "pos_sales/dt=2025-09-02/empty.csv", SALES_HEADER)
    write_landing_file(
        landing,
        "pos_sales/dt=2025-08-31/earlier.csv",
        SALES_HEADER,
        make_sales_record("T0"),
    )
    assert rows_of(external_sales_latest_day(spark, str(landing))) == [
        (day("09-01"), None, 1, None),
        (day("09-01"), "S001", 14, Decimal(120)),
    ]


def test_keeps_orders_without_items_and_quarantines_malformed_orders(
    spark, tmp_path, warehouse
):
    write_landing_file(
        tmp_path / "landing",
        "order_docs/dt=2025-09-01/orders.json",
        '{"order_id": 1, "customer": {"id": "7"},'
        ' "items": [{"sku": "A", "qty": "2", "price": 1.005}, 5, {"qty": 1.5}]}',
        '{"order_id": 2, "items": [{"sku"',
        '{"order_id": "x", "customer": [], "items": {"sku": "A"}}',
        "[]",
        '{"order_id": 5, "items": [{"qty": 1, "price": 2, "k": 1, "k": 2}, "{\\"qty\\": 1, \\"price\\": 2}"]}',
    )
    items_df = documents.publish_order_items(
        open_landing_zone(spark, str(tmp_path / "landing")), warehouse
    )
    assert rows_of(
        items_df,
        "record_number",
        "line_index",
        "order_id",
        "customer_id",
        "item_count",
        "line_amount",
    ) == [
        (1, 0, 1, 7, 3, Decimal("2.02")),
        (1, 1, 1, 7, 3, None),
        (1, 2, 1, 7, 3, None),
        (3, None, None, None, 0, None),
        (5, 0, 5, None, 2, 2),
        (5, 1, 5, None, 2, None),
    ]
    assert rows_of(
        warehouse.table(documents.UNREADABLE_ORDERS).read(), "record_number"
    ) == [(2,), (4,)]


def test_path_discovery_ignores_json_syntax_inside_strings(spark):
    escaped_json = r'{"k\"1": "{\"x\": 1}", "n": -1.5e+3, "n": "true", "2": "a\\"}'
    paths_df = documents.discover_paths(
        {"t": raw_rows(spark, REVIEWS.table, [{"v": escaped_json}])}
    )
    assert rows_of(paths_df, "path", "value_type") == [
        ("2", "STRING"),
        ('k"1', "STRING"),
        ("n", "NUMBER"),
        ("n", "STRING"),
    ]


def test_path_discovery_finds_paths_at_any_depth(spark):
    nested_json = '{"a": {"b": [[1, "1"], {"C": null}, []]}, "ok": true}'
    raw_df = raw_rows(
        spark,
        REVIEWS.table,
        [{"v": text} for text in (nested_json, nested_json, "[1]", "{", "{}")],
    )
    assert rows_of(
        documents.discover_paths({"t": raw_df}), "path", "value_type", "occurrences"
    ) == [
        ("a", "OBJECT", 2),
        ("a.b", "ARRAY", 2),
        ("a.b[]", "ARRAY", 4),
        ("a.b[]", "OBJECT", 2),
        ("a.b[].C", "NULL", 2),
        ("a.b[][]", "NUMBER", 2),
        ("a.b[][]", "STRING", 2),
        ("ok", "BOOLEAN", 2),
    ]


def test_external_query_parses_fields_before_unclosed_quote(spark, tmp_path):
    write_landing_file(
        tmp_path,
        f"{PARTITION_PATH}/a.csv",
        SALES_HEADER,
        'T1,1,"S001",A,2,10.00,0.00,"L1,2025-09-01 10:00:00,,CASH',
    )
    assert rows_of(external_sales_latest_day(spark, str(tmp_path))) == [
        (day("09-01"), "S001", 1, 20)
    ]

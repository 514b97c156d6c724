"""Tests for dimensions and facts on synthetic rows, and for incremental updates to stored marts."""

import threading
from datetime import datetime
from decimal import Decimal
from hashlib import md5

import duckdb
import pyarrow as pa
import pytest

from tests.builders import (
    at,
    count,
    customer,
    instant,
    line,
    order,
    raw_rows,
    make_raw_tables,
)
from tests.support import connect_duckdb, rows_of, run_reference_query
from tillmart.defaults import RUN_TIME
from tillmart.marts import snapshots, vault
from tillmart.marts.fulfilment import refresh_fulfilment_fact
from tillmart.marts.sales import SALES_FACT, refresh_sales_fact
from tillmart.marts.staging import (
    CURRENT_CUSTOMERS_VIEW,
    publish_view,
    stage_customer_changes,
    staging_row_counts,
)
from tillmart.plans import staging
from tillmart.plans.models import Models
from tillmart.quality.checks import CheckFailedError
from tillmart.sources.feeds import POS_SALES, REVIEWS


def digest(text: str) -> str:
    return md5(text.encode()).hexdigest()


def test_staging_accounts_for_every_raw_row(spark):
    raw_df = raw_rows(
        spark,
        "crm_customer_docs",
        [customer(), customer(), {"v": "{}"}, {"v": "[]"}, {"v": ""}],
    )
    assert rows_of(staging.CUSTOMER_CHANGES.row_counts(raw_df)) == [
        ("stage_customer_changes", 5, 2, 1, 1, 1)
    ]


def test_staging_logs_row_counts_without_extra_pass(spark, caplog):
    raw = make_raw_tables(
        spark, pos_sales_lines=[line("T1"), line("T1"), line("T2"), line(None)]
    )
    existing_threads = set(threading.enumerate())
    staged_df = publish_view(staging.POS_LINES, raw)
    (reporter_thread,) = set(threading.enumerate()) - existing_threads
    assert len(staged_df.collect()) == 2
    reporter_thread.join(30)
    assert (
        "'raw_rows': 4, 'unreadable_rows': 0, 'keyless_rows': 1, 'staged_rows': 2"
        in caplog.text
    )


def test_staging_counts_and_views_match_staged_rows(spark, sample):
    counts = {row.model: row for row in staging_row_counts(spark, sample).collect()}
    for model in (staging.POS_LINES, staging.WEB_EVENTS, staging.INVENTORY):
        assert (
            counts[model.name].staged_rows
            == run_reference_query(sample, model.name).num_rows
        )
        assert sum(counts[model.name][2:]) == len(
            connect_duckdb(sample).table(model.source)
        )
    stage_customer_changes(spark, sample)
    assert (
        spark.table(CURRENT_CUSTOMERS_VIEW).count()
        == spark.table("stage_customer_changes").where("is_latest").count()
    )


def test_order_staging_handles_missing_delivery_method_column(spark):
    legacy_df = raw_rows(spark, "ecom_order_lines", [order("O1")]).drop(
        "delivery_method"
    )
    assert rows_of(staging.ORDER_LINES(legacy_df), "order_id", "delivery_method") == [
        ("O1", None)
    ]


def test_filtered_lookup_excludes_superseded_records(spark):
    rows = [
        line("T1", loyalty_id="L1"),
        line("T1", loyalty_id="L2"),
        line("T2", loyalty_id=" L1 "),
    ]
    matched_df = staging.POS_LINES.matching(
        raw_rows(spark, POS_SALES.table, rows), "loyalty_id = 'L1'"
    )
    assert rows_of(matched_df, "transaction_id") == [("T2",)]


def test_sales_lines_join_to_dimension_versions_valid_at_sale_time(spark):
    raw = make_raw_tables(
        spark,
        crm_customer_docs=[
            customer(),
            customer(updated_at="09-05", loyalty_tier="GOLD"),
            customer("C2"),
        ],
        erp_products=[
            {"sku": "A", "unit_cost": 4, "updated_at": "09-03"},
            {"sku": "A", "unit_cost": 6, "updated_at": "09-05"},
        ],
        pos_sales_lines=[
            line("T1", "09-01 10:00", loyalty_id="L1"),
            line("T2", "09-05 00:00", loyalty_id="L1"),
            line("T3", None, loyalty_id="L1"),
            line(
                "T4",
                loyalty_id="L9",
                sku="B",
                qty="0.5",
                unit_price="0.01",
                discount=None,
            ),
        ],
        ecom_order_lines=[
            order(
                "O1",
                customer_email=" Guest@Example.test",
                order_status="returned",
                discount=10,
            ),
            order("O2", order_status="CANCELLED"),
            order("O3", order_status=None),
        ],
    )
    guest_id = "G-" + digest("guest@example.test")[:10]
    assert rows_of(
        Models(raw).sales(
            "transaction_id",
            "customer_id",
            "customer_sk",
            "net_amount",
            "margin_amount",
        )
    ) == [
        ("O1", guest_id, digest(f"{guest_id}|1900-01-01 00:00:00.000"), -90, -84),
        ("T1", "C1", digest("C1|1900-01-01 00:00:00.000"), 10, 6),
        ("T2", "C1", digest("C1|2025-09-05 00:00:00.000"), 10, 4),
        ("T3", "C1", "-1", 10, 10),
        ("T4", "-1", "-1", Decimal("0.01"), Decimal("0.01")),
    ]


@pytest.mark.parametrize("name", ["product_dimension", "store_dimension"])
def test_sales_refresh_rejects_duplicate_dimension_rows(spark, warehouse, name):
    models = Models(
        make_raw_tables(
            spark,
            erp_products=[{"sku": "A", "updated_at": "01-01"}],
            pos_sales_lines=[line("T1")],
        )
    )
    models.adopt(name, getattr(models, name).union(getattr(models, name)))
    with pytest.raises(CheckFailedError, match=name.removesuffix("_dimension")):
        refresh_sales_fact(models, warehouse, RUN_TIME)
    assert not warehouse.table(SALES_FACT).exists


def test_late_arriving_product_does_not_block_merge_or_change_older_rows(
    spark, warehouse
):
    def refresh(costs, lines):
        products = [
            {"sku": "A", "unit_cost": cost, "updated_at": updated_at}
            for updated_at, cost in costs.items()
        ]
        models = Models(
            make_raw_tables(spark, erp_products=products, pos_sales_lines=lines)
        )
        return rows_of(
            refresh_sales_fact(models, warehouse, RUN_TIME),
            "transaction_id",
            "product_sk",
        )

    lines = [
        line("T1", "09-06", _loaded_at="09-07"),
        line("T2", "09-20", _loaded_at="09-21"),
    ]
    before = refresh({"01-01": 1, "09-05": 2}, lines)
    after = refresh(
        {"01-01": 1, "09-03": 2, "09-05": 2},
        [*lines, line("T3", "09-06", _loaded_at="09-22")],
    )
    backdated_sk = digest("A|2025-09-03 00:00:00.000")
    assert after == [before[0], ("T2", backdated_sk), ("T3", backdated_sk)]


def test_merge_adds_column_missing_from_stored_fact(spark, warehouse):
    old_line = line("T1", _loaded_at="09-02")
    new_line = line("T2", "09-20", _loaded_at="09-21")
    stored_df = (
        Models(make_raw_tables(spark, pos_sales_lines=[old_line, new_line]))
        .sales()
        .drop("is_return")
    )
    warehouse.table(SALES_FACT).overwrite(stored_df)
    merged_df = refresh_sales_fact(
        Models(make_raw_tables(spark, pos_sales_lines=[old_line, new_line])),
        warehouse,
        RUN_TIME,
    )
    assert rows_of(merged_df, "transaction_id", "is_return") == [
        ("T1", None),
        ("T2", False),
    ]


def test_fulfilment_fact_accumulates_order_milestones(spark, warehouse):
    placed = [
        order("O1", "09-01 10:00"),
        order("O2", "09-03 10:00", _loaded_at="09-04"),
    ]
    refresh_fulfilment_fact(raw_rows(spark, "ecom_order_lines", placed), warehouse)
    delivered = order(
        "O1",
        None,
        order_status="delivered",
        _loaded_at="09-09",
        _file_name="orders/dt=2025-09-08/f",
    )
    stored_df = refresh_fulfilment_fact(
        raw_rows(spark, "ecom_order_lines", [*placed, delivered]), warehouse
    )
    assert rows_of(
        stored_df, "order_id", "current_status", "days_to_ship", "days_to_deliver"
    ) == [
        ("O1", "DELIVERED", None, 7),
        ("O2", "PLACED", None, None),
    ]


def test_profile_snapshot_expires_only_changed_customers_and_is_idempotent(
    spark, warehouse
):
    def merge_snapshot(run_time, *customers):
        current_df = Models(
            make_raw_tables(spark, crm_customer_docs=list(customers))
        ).current_customers
        snapshots.merge_profile_snapshot(
            warehouse.table("profiles"), current_df, instant(run_time)
        )

    merge_snapshot("10-01", customer("C1"), customer("C2", city=None), customer("C3"))
    for _ in range(2):
        merge_snapshot(
            "11-01",
            customer("C1", loyalty_tier="GOLD"),
            customer("C2", city="", email="new@example.test"),
            customer("C4"),
        )
    min_valid_from = datetime(1900, 1, 1)
    assert rows_of(
        warehouse.table("profiles").read(),
        "customer_id",
        "valid_from",
        "loyalty_tier",
        "is_current",
    ) == [
        ("C1", min_valid_from, "BRONZE", False),
        ("C1", at("11-01"), "GOLD", True),
        ("C2", min_valid_from, "BRONZE", True),
        ("C3", min_valid_from, "BRONZE", True),
        ("C4", min_valid_from, "BRONZE", True),
    ]


def test_store_snapshot_distinguishes_null_from_empty_and_ignores_opened_date(
    spark, warehouse
):
    table = warehouse.table("stores")
    for run_time, store in [
        ("10-01", {}),
        ("11-01", {"opened_date": "01-01"}),
        ("12-01", {"city": ""}),
        ("11-01", {}),
    ]:
        stores_df = Models(
            make_raw_tables(spark, erp_stores=[{"store_id": "S001", **store}])
        ).store_dimension
        snapshots.snapshot_stores(table, stores_df, instant(run_time))
    assert rows_of(table.read(), "valid_from", "city") == [
        (at("10-01"), None),
        (at("12-01"), ""),
    ]


def test_vault_is_append_only(spark, warehouse):
    def load(loaded_at, *changes):
        raw = make_raw_tables(
            spark,
            crm_customer_docs=list(changes),
            pos_sales_lines=[line("T1", loyalty_id="L1")],
        )
        vault.load_vault(Models(raw), warehouse, instant(loaded_at))

    load("10-01", customer())
    load(
        "11-01",
        customer(loyalty_tier="SILVER"),
        customer(updated_at="10-15", loyalty_tier="GOLD"),
    )
    assert rows_of(
        warehouse.table(vault.PROFILE_SATELLITE).read(), "loyalty_tier", "_loaded_at"
    ) == [
        ("BRONZE", instant("10-01")),
        ("GOLD", instant("11-01")),
    ]
    assert (
        warehouse.table(vault.SALES_LINK).version
        == warehouse.table(vault.CUSTOMER_HUB).version
        == 1
    )
    assert rows_of(
        vault.sales_with_current_profiles(warehouse), "transaction_id", "loyalty_tier"
    ) == [("T1", "GOLD")]

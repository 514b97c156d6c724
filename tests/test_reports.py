"""Test reports against hand-calculated results on synthetic rows covering nulls, ties and boundary values."""

import json
from datetime import UTC, datetime

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    count,
    customer,
    day,
    document,
    write_landing_file,
    line,
    make_raw_tables,
    make_touchpoint,
)
from tests.support import rows_of
from tillmart.customers.features import customer_features
from tillmart.frames import literal_frame
from tillmart.governance.audit import pii_access_audit
from tillmart.marts.dimensions import campaign_dimension
from tillmart.reports.stores import closing_stock_by_store
from tillmart.reports.wholesale import orders_of_year
from tillmart.web import analytics

EVENT_COLUMNS = """
    event_date string, event_timestamp bigint, event_name string, user_pseudo_id string,
    event_params array<struct<key: string, value: struct<int_value: bigint>>>,
    traffic_source struct<source: string, medium: string, name: string>,
    ecommerce struct<transaction_id: string, purchase_revenue_in_usd: double>,
    device struct<category: string>, geo struct<country: string>
"""


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given raw tables to a temporary directory and runs a query on it."""

    def run_query(query, **tables):
        for name, df in make_raw_tables(spark, **tables).tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


@pytest.fixture
def events(spark):
    session_param = ("ga_session_id", (7,))
    other_session_param = ("ga_session_id", (8,))
    paid_source = ("search", "cpc", None)
    rows = [
        (
            "20251201",
            2,
            "purchase",
            "U1",
            [session_param, other_session_param],
            paid_source,
            ("X", 10.126),
        ),
        (
            "20251201",
            2,
            "purchase",
            "U1",
            [session_param, other_session_param],
            paid_source,
            ("X", 10.126),
        ),
        (
            "20251231",
            1,
            "Purchase",
            "U1",
            [None, (None, None), session_param],
            None,
            (None, float("inf")),
        ),
        ("20251130", 5, "purchase", None, None, paid_source, None),
        ("20251232", 3, "page_view", None, [], None, None),
    ]
    return literal_frame(spark, [(*row, None, None) for row in rows], EVENT_COLUMNS)


def test_analytics_sessions_use_first_session_id_and_group_nulls(events):
    user_start, anonymous_start = (
        datetime(1970, 1, 1, microsecond=micros, tzinfo=UTC) for micros in (1, 3)
    )
    assert rows_of(analytics.aggregate_sessions(analytics.flatten(events))) == [
        (None, None, anonymous_start, "search", "cpc", None, 1, 2),
        ("U1", 7, user_start, "search", "cpc", None, 2, 3),
    ]


def test_event_param_counts_include_duplicates_and_nulls(events):
    assert rows_of(analytics.count_event_params(events)) == [
        ("Purchase", None, 2),
        ("Purchase", "ga_session_id", 1),
        ("purchase", "ga_session_id", 4),
    ]


def test_repeated_export_overwrites_its_date_partitions_and_feeds_purchase_report(
    spark, warehouse, events
):
    for batch_df in (events, events, events.where("event_date = '20251201'")):
        assert analytics.export_events(batch_df, warehouse).count() == 5
    export_glob = f"{warehouse.root}/{analytics.EXPORT_FOLDER}/**/*.parquet"
    assert duckdb.sql(
        f"SELECT count(*), count(event_date) FROM '{export_glob}'"
    ).fetchall() == [(5, 4)]
    assert rows_of(analytics.analytics_daily_purchases(spark, warehouse.root)) == [
        (day("12-01"), "cpc", 2, 20.25),
        (day("12-31"), None, 0, None),
    ]


def test_pii_audit_excludes_window_start_and_is_case_sensitive(spark, tmp_path):
    def make_record(
        query_id, time="2025-12-02 04:00:01", table="CORE.DIM_CUSTOMER", **extra_fields
    ):
        objects = [
            {
                "objectName": table,
                "columns": [
                    {"columnName": name} for name in ("EMAIL", "phone", "EMAIL")
                ],
            }
        ]
        return json.dumps(
            {
                "query_id": query_id,
                "query_start_time": time,
                "base_objects_accessed": objects,
                **extra_fields,
            }
        )

    access_log = [
        make_record("1", policies_referenced=[]),
        make_record("2", policies_referenced=None),
        make_record("2"),
        make_record("9"),
    ]
    access_log += [
        make_record("3", time="2025-12-02 04:00:00"),
        make_record("4", table="core.dim_customer"),
        "{",
    ]
    write_landing_file(tmp_path, "access_history/dt=2026-01-01/a.json", *access_log)
    queries = [
        json.dumps({"query_id": str(query_id), "query_text": "é" * 121})
        for query_id in range(5)
    ]
    write_landing_file(tmp_path, "query_history/dt=2026-01-01/a.json", *queries)
    audit_df = pii_access_audit(spark, str(tmp_path))
    actual = rows_of(
        audit_df, "query_id", "column_name", "policy_applied", "query_excerpt"
    )
    assert actual == [("1", "EMAIL", True, "é" * 120), ("2", "EMAIL", False, "é" * 120)]


def test_closing_stock_uses_latest_date_across_all_stores(run):
    counts = [
        count("09-01", 50),
        count("09-02", 1),
        count("09-02", None, sku="B"),
        count("09-01", 9, store_id="S002"),
    ]
    lines = [line("T1", "09-01", qty=4), line("T2", "09-02", qty=3)]
    assert rows_of(
        run(closing_stock_by_store, erp_inventory=counts, pos_sales_lines=lines)
    ) == [
        ("S001", day("09-02"), -2, 2, 7),
        ("S002", day("09-02"), 0, 0, 0),
    ]


def test_customer_features_use_30_day_window_and_count_only_purchases_as_baskets(run):
    member = {"loyalty_id": "L1"}
    lines = [
        line("T1", "09-01", **member),
        line("T2", "09-02", **member),
        line("T3", None, **member),
        line("T4", "12-01"),
    ]
    features_df = run(
        customer_features,
        crm_customer_docs=[customer(), customer("C2", loyalty_id="L2", email=None)],
        pos_sales_lines=[*lines, line("R1", "10-01", qty=-1, loyalty_id="L2")],
        web_event_docs=[
            make_touchpoint("E1", "09-01 23:59"),
            make_touchpoint("E2", "09-02"),
            make_touchpoint("E3", "10-02"),
        ],
    )
    assert rows_of(features_df) == [
        ("C1", day("10-01"), None, "BRONZE", 2, 0, 29, 30, 0, 20, 20, 10, 1),
        ("C2", day("10-01"), None, "BRONZE", 0, 0, None, None, 1, -10, -10, -10, 0),
    ]


def test_campaign_name_comes_from_latest_ad_even_if_null(run):
    ads = [
        document(
            date="2025-09-01",
            ad_id="A9",
            campaign_id="K1",
            campaign_name="Old",
            platform="google",
        ),
        document(date="2025-09-03", ad_id="A2", campaign_id="K1"),
        document(
            date="2025-09-03",
            ad_id="A1",
            campaign_id="K1",
            campaign_name="New",
            platform="GOOGLE",
        ),
        document(date="2025-09-03", ad_id="A3"),
    ]
    assert rows_of(
        run(campaign_dimension, ad_performance_docs=ads).drop("campaign_sk")
    ) == [
        ("K1", None, None, "paid_social", day("09-01"), day("09-03")),
        ("UNKNOWN", "Unknown / non-paid campaign", None, None, None, None),
    ]


def test_each_dated_order_belongs_to_one_year(spark, tmp_path):
    times = [
        datetime(1996, 1, 1),
        datetime(1996, 12, 31, 23, 59, 59, 999_999),
        datetime(1997, 1, 1),
        None,
    ]
    schema = "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz"
    orders_df = literal_frame(
        spark, [(key, None, None, time) for key, time in enumerate(times)], schema
    )
    orders_df.write.parquet(str(tmp_path / "orders.parquet"))
    actual = [
        rows_of(orders_of_year(spark, str(tmp_path), year), "o_orderkey")
        for year in (1995, 1996, 1997)
    ]
    assert actual == [[], [(0,), (1,)], [(2,)]]
    assert spark.table("orders_1996").count() == 2

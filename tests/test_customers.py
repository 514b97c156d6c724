"""Test identity clusters, duplicate account detection and order documents. Names and phone numbers are synthetic."""

import json
from collections import defaultdict

from tests.builders import customer, make_raw_tables, make_touchpoint
from tests.support import connect_duckdb, rows_of, run_reference_query
from tillmart.customers.identity_graph import (
    build_identity_clusters,
    identity_graph_clusters,
)
from tillmart.customers.matching import MAX_ACCOUNTS_PER_PHONE, find_likely_duplicates
from tillmart.frames import literal_frame
from tillmart.plans import staging
from tillmart.plans.models import Models
from tillmart.reports.wholesale import customer_order_documents, order_documents


def test_clusters_match_reference_connected_components(spark, sample):
    crm_rows = rows_of(
        run_reference_query(sample, "stage_customer_changes"),
        "customer_id",
        "loyalty_id",
        "email",
    )
    web_rows = rows_of(
        run_reference_query(sample, "stage_web_events"),
        "customer_email",
        "anonymous_id",
    )
    cluster_by_node = {}
    for id_types, rows in (
        (("CUSTOMER_ID", "LOYALTY_ID", "EMAIL"), crm_rows),
        (("EMAIL", "DEVICE"), web_rows),
    ):
        for row in rows:
            linked_nodes = {node for node in zip(id_types, row, strict=True) if node[1]}
            merged_cluster = linked_nodes.union(
                *(cluster_by_node.get(node, ()) for node in linked_nodes)
            )
            cluster_by_node.update(dict.fromkeys(merged_cluster, merged_cluster))
    assert rows_of(identity_graph_clusters(spark, sample)) == sorted(
        (
            *node,
            min(map(":".join, cluster)),
            len(cluster),
            sum(id_type == "CUSTOMER_ID" for id_type, _ in cluster),
        )
        for node, cluster in cluster_by_node.items()
    )


def test_clusters_link_historical_records_and_ignore_blank_identifiers(spark):
    raw = make_raw_tables(
        spark,
        crm_customer_docs=[
            customer(loyalty_id=""),
            customer(updated_at="02-01", loyalty_id=None, email=" "),
        ],
        web_event_docs=[
            make_touchpoint("E1", "09-01", anonymous_id="a:b"),
            make_touchpoint("E2", "09-01", customer_email=""),
        ],
    )
    models = Models(raw)
    assert rows_of(
        build_identity_clusters(
            models.customer_changes, models.staged(staging.WEB_EVENTS)
        )
    ) == [
        ("CUSTOMER_ID", "C1", "CUSTOMER_ID:C1", 3, 1),
        ("DEVICE", "D1", "DEVICE:D1", 1, 0),
        ("DEVICE", "a:b", "CUSTOMER_ID:C1", 3, 1),
        ("EMAIL", "ann@example.test", "CUSTOMER_ID:C1", 3, 1),
    ]


def test_duplicates_require_same_personal_phone_and_similar_name(spark):
    def make_account(customer_id, first_name, phone, city=None):
        return customer(
            customer_id, first_name=first_name, last_name="Test", phone=phone, city=city
        )

    accounts = [
        make_account("A", "Zoë", "+000 555 0100", "Qelmar"),
        make_account("B", "ZOE", "(000) 555-0100", "Qelmar"),
        make_account("C", "Chloe", "0005550100"),
        make_account("D", "Al", "123456"),
        make_account("E", "Al", "123456"),
        *(
            make_account(f"P{i}", "Pat", "0000000")
            for i in range(MAX_ACCOUNTS_PER_PHONE + 1)
        ),
    ]
    customers_df = Models(
        make_raw_tables(spark, crm_customer_docs=accounts)
    ).current_customers
    assert rows_of(find_likely_duplicates(customers_df)) == [("A", "B", 1, True, 0.85)]


def test_order_documents_round_trip_through_json(spark, sample):
    expected = defaultdict(list)
    orders = connect_duckdb(sample).sql(
        "SELECT o_custkey, o_orderkey, o_totalprice, o_orderstatus FROM orders ORDER BY 2"
    )
    for customer_id, order_id, total, status in orders.fetchall():
        expected[customer_id].append(
            {"order_id": order_id, "total": total, "status": status}
        )
    actual = customer_order_documents(spark, sample).collect()
    assert {row.o_custkey: json.loads(row.orders_json) for row in actual} == expected
    assert all(
        row.order_ids == [order["order_id"] for order in expected[row.o_custkey]]
        for row in actual
    )


def test_order_documents_omit_nan_and_null_fields(spark):
    rows = [(None, 2, float("nan"), 'say "hi"'), (None, 1, 1e21, None)]
    orders_df = literal_frame(
        spark,
        rows,
        "o_custkey bigint, o_orderkey bigint, o_totalprice double, o_orderstatus string",
    )
    ((customer_id, order_count, _, orders_json),) = order_documents(orders_df).collect()
    assert (customer_id, order_count) == (None, 2)
    assert json.loads(orders_json) == [
        {"order_id": 1, "total": 1e21},
        {"order_id": 2, "status": 'say "hi"'},
    ]

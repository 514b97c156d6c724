"""Test column masking, row-level security, customer erasure and data sharing. All personal data is synthetic."""

from datetime import date

import pytest

from tests.builders import (
    customer,
    document,
    write_landing_file,
    line,
    order,
    make_raw_tables,
    make_touchpoint,
)
from tests.support import rows_of
from tillmart.frames import literal_frame
from tillmart.governance import access, cleanroom, partners
from tillmart.governance.audit import build_pii_inventory
from tillmart.governance.erasure import erase_customers
from tillmart.plans.models import Models
from tillmart.sources.feeds import CRM_CUSTOMERS, WEB_EVENTS
from tillmart.sources.landing import open_landing_zone
from tillmart.sources.raw import RawTables
from tillmart.warehouse import TableSpec

PEOPLE_SPEC = TableSpec(
    "people",
    personal={
        "mail": "email",
        "tel": "phone",
        "nick": "name",
        "born": "birth_date",
        "ip": "address",
    },
)


def test_columns_are_masked_by_stored_pii_tags(spark, warehouse):
    rows = [
        (
            "C1",
            "a.b@x@example.test",
            "+000 555-0100",
            "Ann",
            date(1990, 7, 4),
            "192.0.2.1",
        ),
        ("C2", "no at sign", "123", "", None, None),
        ("C3", "@example.test", "", None, None, None),
    ]
    schema = (
        "customer_id string, mail string, tel string, nick string, born date, ip string"
    )
    warehouse.publish(PEOPLE_SPEC, literal_frame(spark, rows, schema))
    assert rows_of(
        access.read_as_role(warehouse, PEOPLE_SPEC.name, "ANY_OTHER_ROLE")
    ) == [
        ("C1", "*****@x@example.test", "*********0100", "***", date(1990, 1, 1), None),
        ("C2", "*****", "123", "***", None, None),
        ("C3", "@example.test", "", None, None, None),
    ]
    assert (
        rows_of(access.read_as_role(warehouse, PEOPLE_SPEC.name, "FR_MARKETING"))
        == rows
    )
    assert ("people", "nick", "name", 2, 2) in rows_of(
        build_pii_inventory(warehouse, warehouse.table_names())
    )


def test_region_grants_are_idempotent_and_filter_rows_by_role(spark, warehouse):
    warehouse.publish(
        "sales",
        literal_frame(
            spark, [("KE",), ("QA",), ("ke",), (None,)], "store_region string"
        ),
    )
    assert access.read_as_role(warehouse, "sales", "FR_ANALYST").isEmpty()
    for _ in range(2):
        grants_df = access.grant_regions(
            warehouse, [*access.STANDARD_GRANTS, ("FR_ANALYST", "KE")]
        )
    assert grants_df.count() == len(access.STANDARD_GRANTS)
    roles = ("FR_ANALYST", "FR_MARKETING", "RETAIL_ENGINEER", "STRANGER")
    assert [
        access.read_as_role(warehouse, "sales", role).count() for role in roles
    ] == [1, 2, 4, 0]


def test_erasure_covers_historical_loyalty_ids_and_retains_sales_rows(
    spark, tmp_path, warehouse
):
    write_landing_file(
        tmp_path / "landing",
        "erasure_requests/dt=2025-09-01/a.csv",
        "customer_id",
        "C1",
        "C1",
        "C404",
        "C2,stray",
    )
    landing = open_landing_zone(spark, str(tmp_path / "landing"))
    raw = make_raw_tables(
        spark,
        crm_customer_docs=[
            customer(loyalty_id=" L0"),
            customer(email=""),
            customer("C2", loyalty_id="L2", email=None),
        ],
        review_docs=[
            document(customer_id="C1"),
            document(customer_id="C2"),
            {"v": "[]"},
        ],
        web_event_docs=[
            make_touchpoint("E1", "09-01", customer_email="ANN@example.test "),
            make_touchpoint("E2", "09-01", customer_email=""),
        ],
        pos_sales_lines=[
            line("T1", loyalty_id="L0 "),
            line("T2", loyalty_id="L1"),
            line("T3", loyalty_id="L2"),
            line("T4"),
        ],
        ecom_order_lines=[order("O1")],
    )
    assert rows_of(erase_customers(landing, raw, warehouse)) == [
        ("crm_customer_docs", 3, 2, 0, 1),
        ("ecom_order_lines", 1, 0, 1, 1),
        ("pos_sales_lines", 4, 0, 2, 4),
        ("review_docs", 3, 1, 0, 2),
        ("web_event_docs", 2, 1, 0, 1),
    ]
    rerun_df = erase_customers(landing, RawTables(spark, warehouse.root), warehouse)
    assert set(rows_of(rerun_df, "rows_deleted", "rows_blanked")) == {(0, 0)}


def test_partner_share_filters_by_brand_at_time_of_sale(spark, warehouse):
    product_versions = [
        {"sku": "A", "brand": "Orvella", "updated_at": "01-01"},
        {"sku": "A", "brand": "Tazmiro", "updated_at": "09-02"},
    ]
    models = Models(
        make_raw_tables(
            spark,
            erp_products=product_versions,
            pos_sales_lines=[line("T1", qty=2), line("T2", "09-03")],
        )
    )
    mapping_df = partners.assign_brands(warehouse)
    assert rows_of(
        partners.build_partner_share("PARTNER_A", models, mapping_df.union(mapping_df)),
        "brand",
        "units",
    ) == [("Orvella", 2)]
    assert partners.build_partner_share("PARTNER_Z", models, mapping_df).isEmpty()


@pytest.fixture
def room(spark):
    def run_overlap(segment_sizes: dict, group_by=("segment",), **limits):
        customers = [
            (f"{segment}{i}", segment, "KE", 2, i < 10)
            for segment, size in segment_sizes.items()
            for i in range(size)
        ]
        schema = "email_sha256 string, segment string, country_code string, brand_spend int, bought_brand boolean"
        exposure_rows = [
            (row[0], creative)
            for row in customers
            for creative in ("video", "video", "display")
        ]
        exposures_df = literal_frame(
            spark, exposure_rows, "email_sha256 string, creative string"
        )
        return rows_of(
            cleanroom.compute_overlap(
                literal_frame(spark, customers, schema),
                exposures_df,
                group_by,
                **limits,
            )
        )

    return run_overlap


def test_small_groups_are_pooled_and_suppressed_if_still_below_min_size(room):
    assert room({None: 50, "a": 30, "b": 20}) == [
        (False, None, 50, 10, 20, 100),
        (True, None, 50, 20, 40, 100),
    ]
    assert room({"a": 49}, ["creative", "segment"]) == []


@pytest.mark.parametrize(
    "request_",
    [{"group_by": ["email_sha256"]}, {"group_by": ["brand_spend"]}, {"min_size": 1}],
)
def test_rejects_requests_that_could_identify_individuals(room, request_):
    with pytest.raises(cleanroom.PrivacyViolationError):
        room({"a": 60}, **request_)

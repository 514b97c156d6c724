"""Tests for role-based SQL access: table grants, column masking and row-level security by region."""

import pytest
from pyspark.errors import AnalysisException

from tests.builders import customer, raw_rows
from tests.support import rows_of
from tillmart.frames import literal_frame
from tillmart.governance.access import grant_regions
from tillmart.governance.sql_access import AccessDenied, query_as_role
from tillmart.warehouse import TableSpec, Warehouse

CUSTOMERS = TableSpec("customer_dimension", personal={"email": "email"})


@pytest.fixture(scope="module")
def marts(spark, tmp_path_factory):
    """Return a warehouse with synthetic customer and sales tables and region grants."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("marts")))
    warehouse.publish(
        CUSTOMERS,
        literal_frame(
            spark, [("C1", "ann@example.test")], "customer_id string, email string"
        ),
    )
    sales = [("C1", "KE"), ("C1", "QA"), ("C1", None)]
    warehouse.publish(
        "sales_fact",
        literal_frame(spark, sales, "customer_id string, store_region string"),
    )
    warehouse.publish(
        "crm_customer_docs", raw_rows(spark, "crm_customer_docs", [customer()])
    )
    grant_regions(warehouse)
    return warehouse


def test_masks_and_region_filters_apply_before_user_query(marts):
    join_query = "WITH s AS (SELECT * FROM Sales_Fact) SELECT store_region, email FROM s NATURAL JOIN customer_dimension;"
    assert rows_of(query_as_role(marts, "RETAIL_ENGINEER", join_query))[0] == (
        None,
        "ann@example.test",
    )
    assert rows_of(query_as_role(marts, "FR_REGION_QA_MANAGER", join_query)) == [
        ("QA", "*****@example.test")
    ]
    for table in ("customer_dimension", "stage_customer_changes"):
        count_query = f"SELECT count(*) FROM {table} WHERE email LIKE 'ann%'"
        assert [
            query_as_role(marts, role, count_query).first()[0]
            for role in ("RETAIL_ENGINEER", "FR_DATA_SCIENTIST")
        ] == [1, 0]


@pytest.mark.parametrize(
    ("role", "table"),
    [
        ("FR_DATA_SCIENTIST", "crm_customer_docs"),
        ("FR_MARKETING", "stage_customer_changes"),
        ("FR_ANALYST", "region_grants"),
        ("STRANGER", "sales_fact"),
    ],
)
def test_access_is_denied_without_table_grant(marts, role, table):
    query_as_role(marts, "RETAIL_ENGINEER", f"SELECT * FROM {table}")
    with pytest.raises(AccessDenied, match=table):
        query_as_role(marts, role, f"SELECT (SELECT count(*) FROM {table})")


@pytest.mark.parametrize(
    "query",
    [
        "SELECT * FROM parquet.`{root}/customer_dimension/data`",
        "CREATE TEMPORARY VIEW leak USING parquet OPTIONS (path '{root}/customer_dimension/data')",
        "SET spark.sql.runSQLOnFiles = true",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')",
    ],
)
def test_queries_cannot_bypass_secure_views(marts, query):
    with pytest.raises((AccessDenied, AnalysisException)):
        query_as_role(marts, "FR_ANALYST", query.format(root=marts.root))


def test_table_stays_queryable_and_masked_after_rebuild(spark, warehouse):
    for email in ("ann@example.test", "bo@other.test"):
        warehouse.publish(CUSTOMERS, literal_frame(spark, [(email,)], "email string"))
    assert rows_of(
        query_as_role(warehouse, "FR_ANALYST", "SELECT email FROM customer_dimension")
    ) == [("*****@other.test",)]

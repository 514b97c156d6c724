"""Row-level security that restricts each role to its granted regions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import literal_frame
from tillmart.functions.money import total
from tillmart.governance.masking import mask_for_role
from tillmart.operators.lookups import lookup_join
from tillmart.plans.models import Models
from tillmart.storage.merge import insert_missing
from tillmart.warehouse import Warehouse

REGION_GRANTS = "region_grants"
REGION_COLUMN = "store_region"
_GRANT_SCHEMA = f"role_name string, {REGION_COLUMN} string"

# These roles can read all rows, including those with a missing or misspelled region.
UNRESTRICTED_ROLES = ("RETAIL_ENGINEER",)

STANDARD_GRANTS = (
    ("FR_ANALYST", "KE"),
    ("FR_REGION_QA_MANAGER", "QA"),
    ("FR_MARKETING", "KE"),
    ("FR_MARKETING", "QA"),
    ("FR_DATA_SCIENTIST", "KE"),
    ("FR_DATA_SCIENTIST", "QA"),
)


def grant_regions(
    warehouse: Warehouse, grants: Iterable[tuple[str, str]] = STANDARD_GRANTS
) -> DataFrame:
    """Insert any missing (role, region) pairs into the grants table and return its contents."""
    table = warehouse.table(REGION_GRANTS)
    grants_df = literal_frame(warehouse.spark, sorted(set(grants)), _GRANT_SCHEMA)
    insert_missing(table, grants_df, grants_df.columns)
    return table.read()


def filter_by_role(df: DataFrame, grants_df: DataFrame, role: str) -> DataFrame:
    """Filter rows to the regions granted to a role. A restricted role with no grants gets no rows."""
    if role in UNRESTRICTED_ROLES:
        return df
    return df.join(
        grants_df.where(F.col("role_name") == role), REGION_COLUMN, "left_semi"
    ).select(*df.columns)


def with_authorized_roles(df: DataFrame, grants_df: DataFrame) -> DataFrame:
    """Explode each row into one row per authorized ``role_name``, evaluating all roles in a single pass."""
    region_roles_df = grants_df.groupBy(REGION_COLUMN).agg(
        F.collect_set("role_name").alias("_granted")
    )
    unrestricted_roles = F.lit(list(UNRESTRICTED_ROLES))
    authorized_roles = F.coalesce(
        F.array_union("_granted", unrestricted_roles), unrestricted_roles
    )
    joined_df = lookup_join(df, region_roles_df, [REGION_COLUMN])
    return joined_df.select(F.explode(authorized_roles).alias("role_name"), *df.columns)


def read_as_role(warehouse: Warehouse, table_name: str, role: str) -> DataFrame:
    """Read a table as a role, applying tag-based masking and, if it has a region column, row-level filtering."""
    df = warehouse.table(table_name).read()
    if REGION_COLUMN in df.columns:
        grants_table = warehouse.table(REGION_GRANTS)
        df = filter_by_role(
            df,
            (
                grants_table.read()
                if grants_table.exists
                else literal_frame(warehouse.spark, [], _GRANT_SCHEMA)
            ),
            role,
        )
    return mask_for_role(df, role)


def region_access_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and net sales visible to each role in the sales fact, by region."""
    sales_df = Models.open(spark, data_dir).sales(REGION_COLUMN, "net_amount")
    visible_df = with_authorized_roles(
        sales_df, grant_regions(Warehouse.scratch(spark))
    )
    return visible_df.groupBy("role_name", REGION_COLUMN).agg(
        F.count("*").alias("lines"), total("net_amount").alias("net_sales")
    )

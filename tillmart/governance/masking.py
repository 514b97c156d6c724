"""Dynamic masking of PII columns for roles without PII access. Stored values are never modified."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import union_all
from tillmart.governance.tags import get_pii_columns
from tillmart.marts.dimensions import CUSTOMERS, publish_model
from tillmart.plans.models import Models
from tillmart.warehouse import Warehouse

ENTITLED_ROLES = frozenset({"FR_MARKETING", "RETAIL_ENGINEER"})

# Masking function for each PII kind. All of them preserve nulls.
MASKS: Mapping[str, Callable[[Column], Column]] = {
    "email": lambda email: F.regexp_replace(email, r"\A[^@]+", "*****"),
    "phone": lambda phone: F.lpad(F.right(phone, F.lit(4)), F.length(phone), "*"),
    "name": lambda name: F.when(name.isNotNull(), "***"),
    "birth_date": lambda birth_date: F.trunc(birth_date, "year"),
}


def mask_for_role(df: DataFrame, role: str) -> DataFrame:
    """Mask PII-tagged columns unless the role is entitled to them. PII kinds with no mask are set to null."""
    if role in ENTITLED_ROLES:
        return df

    def mask_column(name: str, pii_kind: str) -> Column:
        return (
            MASKS[pii_kind](F.col(name))
            if pii_kind in MASKS
            else F.lit(None).cast(df.schema[name].dataType)
        )

    return df.withColumns(
        {
            name: mask_column(name, pii_kind)
            for name, pii_kind in get_pii_columns(df).items()
        }
    )


def masked_customers_by_role(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = ("FR_MARKETING", "FR_ANALYST"),
) -> DataFrame:
    """Return the current records of the published customer dimension once per role, with that role's masking."""
    models = Models.open(spark, data_dir)
    customers_df = models.published(CUSTOMERS.name) or publish_model(
        CUSTOMERS, models, Warehouse.scratch(spark)
    )
    current_df = customers_df.where("is_current").select(
        "customer_id",
        "email",
        "phone",
        "first_name",
        "last_name",
        "birth_date",
        "loyalty_tier",
    )
    return union_all(
        mask_for_role(current_df, role).select(F.lit(role).alias("role_name"), "*")
        for role in roles
    )

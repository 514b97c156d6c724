"""Identity resolution: map customer ids, loyalty ids and emails to customers.

An email that is not in the CRM belongs to a guest, whose id is derived from the email alone. Facts
therefore need only the CRM identifiers to resolve their customers.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.frames import union_all
from tillmart.operators.lookups import lookup_join

CRM, GUEST = "CRM", "GUEST"
CUSTOMER_ID = "CUSTOMER_ID"
LOYALTY_ID = "LOYALTY_ID"
EMAIL = "EMAIL"
IDENTIFIER_COLUMNS = ["identifier_type", "identifier_value"]

# Maps each identifier type to its CRM column.
CRM_IDENTIFIERS = {CUSTOMER_ID: "customer_id", LOYALTY_ID: "loyalty_id", EMAIL: "email"}


def identifier(id_type: str, column: str) -> list[Column]:
    """Return the ``identifier_type`` and ``identifier_value`` columns for one identifier."""
    return [
        F.lit(id_type).alias("identifier_type"),
        F.col(column).alias("identifier_value"),
    ]


def identifier_array(columns_by_type: Mapping[str, str]) -> Column:
    """Return a row's identifiers as an array of (type, value) structs."""
    return F.array(
        *[
            F.struct(*identifier(id_type, column))
            for id_type, column in columns_by_type.items()
        ]
    )


def guest_id(email: Column | str) -> Column:
    """Derive a guest's customer id from a hash of their email."""
    return F.concat(F.lit("G-"), F.substring(F.md5(email), 1, 10))


def crm_identities(current_customers: DataFrame) -> DataFrame:
    """Map each current CRM identifier to its lowest customer id. ``claimants`` counts the customers that share it."""
    identifiers = current_customers.select(
        "customer_id", F.inline(identifier_array(CRM_IDENTIFIERS))
    )
    return (
        identifiers.where(F.col("identifier_value").isNotNull())
        .groupBy(*IDENTIFIER_COLUMNS)
        .agg(F.min("customer_id").alias("customer_id"), F.count("*").alias("claimants"))
    )


def build_identity_map(known: DataFrame, *email_sources: DataFrame) -> DataFrame:
    """Return the ``known`` CRM identities plus a guest identity for each unmatched ``customer_email`` in the sources."""
    emails = union_all(
        source.select(*identifier(EMAIL, "customer_email")) for source in email_sources
    )
    guests = emails.dropna().distinct().join(known, IDENTIFIER_COLUMNS, "left_anti")
    return known.select(
        *IDENTIFIER_COLUMNS, "customer_id", F.lit(CRM).alias("customer_source")
    ).union(
        guests.select(*IDENTIFIER_COLUMNS, guest_id("identifier_value"), F.lit(GUEST))
    )


def resolve_customer_id() -> Column:
    """Return the matched ``customer_id``, falling back to the guest id for emails. Null for an unknown loyalty id."""
    return F.coalesce(
        "customer_id",
        F.when(F.col("identifier_type") == EMAIL, guest_id("identifier_value")),
    )


def resolve_customers(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Replace the identifier columns with the resolved ``customer_id``."""
    joined_df = lookup_join(
        rows, known.select(*IDENTIFIER_COLUMNS, "customer_id"), IDENTIFIER_COLUMNS
    )
    return joined_df.withColumn("customer_id", resolve_customer_id()).drop(
        *IDENTIFIER_COLUMNS
    )

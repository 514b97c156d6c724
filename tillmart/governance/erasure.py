"""Apply erasure requests to the raw tables that contain PII. Sales records are retained."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillmart.concurrency import run_concurrently
from tillmart.frames import literal_frame
from tillmart.functions.json_fields import with_json_fields
from tillmart.functions.values import tidy_email
from tillmart.governance.tags import tag_pii_columns
from tillmart.plans.identity import (
    CRM_IDENTIFIERS,
    CUSTOMER_ID,
    EMAIL,
    LOYALTY_ID,
    identifier,
    identifier_array,
)
from tillmart.plans.staging import parse_json_documents
from tillmart.quality.checks import CheckFailedError
from tillmart.sources.feeds import CRM_CUSTOMERS, ERASURE_REQUESTS, FEED_BY_TABLE
from tillmart.sources.landing import LandingZone, open_landing_zone
from tillmart.sources.raw import RawTables
from tillmart.sources.records import good_records
from tillmart.storage.scratch import materialized
from tillmart.warehouse import Warehouse


@dataclass(frozen=True)
class Trace:
    """The location and type of a customer identifier in a raw table.

    JSON documents that match an erasure request are deleted. In other tables, only the identifier is set to null.
    """

    table: str
    field: str
    identifier_type: str

    @property
    def is_document(self) -> bool:
        """Whether the table holds JSON documents."""
        return FEED_BY_TABLE[self.table].format == "json"


CRM_TRACE = Trace(CRM_CUSTOMERS.table, "customer_id", CUSTOMER_ID)
OTHER_TRACES = (
    Trace("review_docs", "customer_id", CUSTOMER_ID),
    Trace("web_event_docs", "customer_email", EMAIL),
    Trace("pos_sales_lines", "loyalty_id", LOYALTY_ID),
    Trace("ecom_order_lines", "customer_email", EMAIL),
)


def _normalize_identifier(field: str, identifier_type: str) -> Column:
    return {CUSTOMER_ID: F.col, LOYALTY_ID: F.trim, EMAIL: tidy_email}[identifier_type](
        field
    )


def get_identifiers_to_erase(
    requests_df: DataFrame, raw_customers_df: DataFrame
) -> DataFrame:
    """Return the requested customer IDs, plus every loyalty ID and email in their CRM history."""
    requested_ids_df = requests_df.select("customer_id").dropna().distinct()
    linked_fields = {
        id_type: field
        for id_type, field in CRM_IDENTIFIERS.items()
        if id_type != CUSTOMER_ID
    }
    return (
        parse_json_documents(
            raw_customers_df, dict.fromkeys(CRM_IDENTIFIERS.values(), "string")
        )
        .join(requested_ids_df, "customer_id", "left_semi")
        .withColumns(
            {
                field: _normalize_identifier(field, id_type)
                for id_type, field in linked_fields.items()
            }
        )
        .select(F.inline(identifier_array(linked_fields)))
        .where(F.col("identifier_value") != "")
        .union(requested_ids_df.select(*identifier(CUSTOMER_ID, "customer_id")))
        .distinct()
    )


def _flag_for_erasure(df: DataFrame, trace: Trace, erased: DataFrame) -> DataFrame:
    """Add a ``_requested`` flag that is true for rows whose identifier is in ``erased``."""
    identifiers_df = erased.where(
        F.col("identifier_type") == trace.identifier_type
    ).select("identifier_value")
    parsed_df = (
        with_json_fields(df, "v", {trace.field: "string"}) if trace.is_document else df
    )
    normalized_id = _normalize_identifier(trace.field, trace.identifier_type)
    joined_df = parsed_df.join(
        identifiers_df, normalized_id == F.col("identifier_value"), "left"
    )
    return joined_df.select(
        *df.columns, F.col("identifier_value").isNotNull().alias("_requested")
    )


def _erase_from_table(
    trace: Trace, raw: RawTables, erased: DataFrame, target: Warehouse
) -> tuple:
    source_df = raw[trace.table]
    should_erase = F.col("_requested")
    flagged_df = _flag_for_erasure(source_df, trace, erased)
    if trace.is_document:
        retained_df = flagged_df.where(~should_erase)
    else:
        retained_df = flagged_df.withColumn(
            trace.field, F.when(~should_erase, F.col(trace.field))
        )

    def verify_erasure(written_df: DataFrame) -> None:
        if (
            not _flag_for_erasure(written_df, trace, erased)
            .where(should_erase)
            .isEmpty()
        ):
            raise CheckFailedError(
                f"{trace.table} still holds a requested {trace.field}"
            )

    def count_rows_and_nulls(df: DataFrame) -> Row:
        return df.agg(
            F.count("*"),
            F.lit(0) if trace.is_document else F.count_if(F.isnull(trace.field)),
        ).first()

    table = target.table(trace.table)
    table.overwrite(
        tag_pii_columns(
            retained_df.drop("_requested"), FEED_BY_TABLE[trace.table].personal
        ),
        audit=verify_erasure,
    )
    (rows_before, nulls_before), (rows_after, nulls_after) = count_rows_and_nulls(
        source_df
    ), count_rows_and_nulls(table.read())
    return (
        trace.table,
        rows_before,
        rows_before - rows_after,
        nulls_after - nulls_before,
        rows_after,
    )


def erase_customers(
    landing: LandingZone, raw: RawTables, target: Warehouse
) -> DataFrame:
    """Write the raw tables to ``target`` with erasure requests applied, and return per-table row counts.

    Each table is published only after the erasure is verified. The CRM table is processed last because it maps
    customer IDs to loyalty IDs and emails, and retrying an interrupted run requires that mapping.
    """
    requests_df = good_records(landing, ERASURE_REQUESTS)
    with materialized(
        get_identifiers_to_erase(requests_df, raw[CRM_TRACE.table])
    ) as identifiers_df:
        counts = run_concurrently(
            raw.spark,
            *[
                partial(_erase_from_table, trace, raw, identifiers_df, target)
                for trace in OTHER_TRACES
            ],
        )
        counts.append(_erase_from_table(CRM_TRACE, raw, identifiers_df, target))
    schema = "table_name string, rows_before bigint, rows_deleted bigint, rows_blanked bigint, rows_after bigint"
    return literal_frame(raw.spark, counts, schema)


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply landed erasure requests to copies of the five raw tables and return the counts. The input is unchanged."""
    return erase_customers(
        open_landing_zone(spark, data_dir),
        RawTables(spark, data_dir),
        Warehouse.scratch(spark),
    )

"""Sales line fact table: one row per store receipt line or online order line, with returns as negative values.

Each step adds one group of columns, so consumers run only the joins for the columns they need.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.frames import union_all
from tillmart.functions.keys import UNKNOWN_KEY, hash_key, receipt_day
from tillmart.functions.money import line_amount, line_net
from tillmart.functions.times import date_key, to_local_date
from tillmart.operators.time_joins import History
from tillmart.plans import dimensions
from tillmart.plans.dimensions import ONLINE
from tillmart.plans.identity import EMAIL, IDENTIFIER_COLUMNS, LOYALTY_ID, identifier
from tillmart.sources.seeds import NO_PROMOTION
from tillmart.storage.packing import ColumnEncoding

STORE = "STORE"
# Identifier type for anonymous sales with no loyalty ID.
RECEIPT = "RECEIPT"

FACT_COLUMNS = {
    "sales_line_key": "string",
    "sales_channel": "string",
    "transaction_id": "string",
    "line_no": "bigint",
    "date_key": "bigint",
    "sale_date": "date",
    "sold_at": "timestamp_ntz",
    "store_sk": "string",
    "store_id": "string",
    "store_region": "string",
    "product_sk": "string",
    "sku": "string",
    "customer_sk": "string",
    "customer_id": "string",
    "promotion_sk": "string",
    "quantity": "decimal(10,2)",
    "unit_price": "decimal(12,2)",
    "gross_amount": "decimal(14,2)",
    "discount_amount": "decimal(14,2)",
    "net_amount": "decimal(14,2)",
    "cost_amount": "decimal(14,2)",
    "margin_amount": "decimal(14,2)",
    "is_return": "boolean",
    "_loaded_at": "timestamp",
}


def conform_store_lines(pos_lines: DataFrame) -> DataFrame:
    """Conform staged POS lines to the shared sales schema, identifying customers by loyalty ID.

    About half have no loyalty ID. These fall back to the transaction ID, which matches no customer.
    """
    return pos_lines.select(
        F.lit(STORE).alias("sales_channel"),
        "transaction_id",
        "line_no",
        "store_id",
        "sku",
        "quantity",
        "unit_price",
        "discount_amount",
        "promo_code",
        "sold_at",
        F.lit(None).cast("string").alias("region_override"),
        F.when(F.col("loyalty_id").isNull(), RECEIPT)
        .otherwise(LOYALTY_ID)
        .alias("identifier_type"),
        F.coalesce("loyalty_id", "transaction_id").alias("identifier_value"),
        "_loaded_at",
    )


def conform_online_lines(order_lines: DataFrame) -> DataFrame:
    """Conform staged order lines to the shared sales schema, dropping cancelled orders and negating returns."""

    def negate_if_returned(column: str) -> Column:
        return (
            F.when(F.col("order_status") == "RETURNED", -F.col(column))
            .otherwise(F.col(column))
            .alias(column)
        )

    return order_lines.where(F.col("order_status") != "CANCELLED").select(
        F.lit(ONLINE).alias("sales_channel"),
        F.col("order_id").alias("transaction_id"),
        F.col("order_line").alias("line_no"),
        F.lit(ONLINE).alias("store_id"),
        "sku",
        negate_if_returned("quantity"),
        "unit_price",
        negate_if_returned("discount_amount"),
        F.lit(None).cast("string").alias("promo_code"),
        F.col("ordered_at").alias("sold_at"),
        F.col("ship_country").alias("region_override"),
        *identifier(EMAIL, "customer_email"),
        "_loaded_at",
    )


def union_sales_channels(pos_lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Conform and union store and online sales lines."""
    return union_all(
        [conform_store_lines(pos_lines), conform_online_lines(order_lines)]
    )


def _derived_columns() -> dict[str, Column]:
    return {
        "sales_line_key": hash_key("sales_channel", "transaction_id", "line_no"),
        "date_key": date_key(to_local_date("sold_at")),
        "gross_amount": line_amount(F.col("quantity") * F.col("unit_price")),
        "net_amount": line_amount(line_net()),
        "is_return": F.col("quantity") < 0,
    }


FACT_PACKING = ColumnEncoding(
    lambda: {
        **_derived_columns(),
        "store_sk": hash_key("store_id"),
        "_receipt_day": receipt_day("transaction_id"),
    },
    (
        "sales_channel",
        "transaction_id",
        "line_no",
        "sold_at",
        "store_id",
        "quantity",
        "unit_price",
        "discount_amount",
    ),
    digests=("product_sk", "customer_sk"),
)
# Encoding for rows built directly from staged lines, so derived columns are computed only once, after the shuffle.
NEW_FACT_PACKING = replace(
    FACT_PACKING,
    computed=(
        "sales_line_key",
        "date_key",
        "gross_amount",
        "net_amount",
        "is_return",
        "_receipt_day",
    ),
)


def with_measures(lines: DataFrame) -> DataFrame:
    """Add the derived columns that need no join: line key, dates, amounts and return flag."""
    return lines.withColumns(
        {
            **_derived_columns(),
            "line_no": F.col("line_no").cast("bigint"),
            "sale_date": to_local_date("sold_at"),
            "discount_amount": line_amount(F.col("discount_amount")),
        }
    )


def with_customer(
    lines: DataFrame, lookup_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace the identifier columns with the customer keys from ``lookup_fn``.

    Anonymous lines skip the lookup. Both anonymous and unmatched lines get the unknown member key.
    """
    is_anonymous = F.col("identifier_type").eqNullSafe(RECEIPT)
    resolved_df = lookup_fn(lines.where(~is_anonymous))
    combined_df = union_all(
        [resolved_df, lines.where(is_anonymous).drop(*IDENTIFIER_COLUMNS)]
    )
    return combined_df.fillna(
        {key: UNKNOWN_KEY for key in resolved_df.columns if key not in lines.columns}
    )


def with_region(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the store key and region. The online store has no region, so its lines use the shipping country."""
    joined_df = dimensions.with_store(lines, stores)
    return joined_df.withColumn(
        "store_region", F.coalesce("store_region", "region_override")
    )


def with_margin(lines: DataFrame, products: History) -> DataFrame:
    """Join the product version as of the sale time and derive cost and margin from it."""
    cost = F.col("quantity") * F.coalesce("unit_cost", F.lit(0))
    lookup_fn = partial(
        dimensions.with_product_version, products=products, time=F.col("sold_at")
    )
    joined_df = ColumnEncoding(digests=("customer_sk",)).through(
        lines, lookup_fn, ("sku", "sold_at")
    )
    return joined_df.withColumns(
        {
            "cost_amount": line_amount(cost),
            "margin_amount": line_amount(line_net() - cost),
        }
    )


def with_promotion(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add the promotion key. Null or unmatched codes default to the ``NO_PROMOTION`` member."""
    joined_df = lines.join(
        F.broadcast(promotions.select("promo_code", "promotion_sk")),
        "promo_code",
        "left",
    )
    return joined_df.withColumn(
        "promotion_sk", F.coalesce("promotion_sk", hash_key(F.lit(NO_PROMOTION)))
    )

"""Loyalty card purchase history and matching of returns to their original sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.money import line_amount, line_net
from tillmart.functions.times import to_local_date
from tillmart.operators.ranking import with_global_row_number
from tillmart.operators.time_joins import as_of_join
from tillmart.plans.staging import POS_LINES, RETURN_PREFIX
from tillmart.sources.raw import RawTables
from tillmart.storage.scratch import materialize


def get_purchase_history(raw_lines: DataFrame, card: str) -> DataFrame:
    """Return all POS lines for a loyalty card, including returns, numbered chronologically."""
    lines = POS_LINES.matching(
        raw_lines,
        F.col("loyalty_id") == card,
        raw_hint=F.col("loyalty_id").contains(card),
    )
    numbered = with_global_row_number(
        lines, [F.asc_nulls_last("sold_at"), "transaction_id", "line_no"], "history_no"
    )
    return numbered.select(
        "history_no",
        "transaction_id",
        "line_no",
        to_local_date("sold_at").alias("sale_date"),
        "store_id",
        "sku",
        "quantity",
        line_amount(line_net()).alias("net_amount"),
    )


def match_returns(pos_lines: DataFrame) -> DataFrame:
    """Match each return line to the latest prior sale with the same loyalty card and SKU, in any store."""
    join_keys = ["loyalty_id", "sku"]
    # Unlike a filter on is_return, a predicate on the key is pushed down past deduplication to the scan.
    is_return = F.col("transaction_id").startswith(RETURN_PREFIX)
    returns = pos_lines.where(is_return).select(
        "transaction_id", "line_no", *join_keys, F.col("sold_at").alias("returned_at")
    )
    sale_keys = ["sale_transaction_id", "sale_line_no"]
    sale_lines = pos_lines.where(~is_return & (F.col("quantity") > 0))
    sales = sale_lines.select(*join_keys, *POS_LINES.key, "sold_at").toDF(
        *join_keys, *sale_keys, "sold_at"
    )
    matched = as_of_join(
        materialize(returns), sales, join_keys, "returned_at", "sold_at", ties=sale_keys
    )
    return matched.withColumn(
        "days_to_return",
        F.datediff(to_local_date("returned_at"), to_local_date("sold_at")),
    )


def customer_purchase_history(
    spark: SparkSession, data_dir: str, card: str = "L0012345"
) -> DataFrame:
    """Return a loyalty card's full purchase history for a customer service screen."""
    return get_purchase_history(RawTables(spark, data_dir)[POS_LINES.source], card)


def returns_matched_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each POS return line to its most likely original sale."""
    return match_returns(POS_LINES(RawTables(spark, data_dir)[POS_LINES.source]))

"""Market basket analysis of products frequently bought together."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.operators.cooccurrence import top_pairs
from tillmart.operators.ranking import top_n_rows
from tillmart.sources.raw import RawTables


def top_product_pairs(
    raw_lines: DataFrame, days: int = 14, limit: int = 10
) -> DataFrame:
    """Return the product pairs that co-occur in the most baskets within ``days`` days of the latest sale."""
    max_sold_at = raw_lines.agg(F.max("sold_at").cast("string")).first()[0]
    window_start = F.lit(max_sold_at).cast("timestamp_ntz") - F.lit(
        timedelta(days=days)
    )
    purchases = raw_lines.where((F.col("qty") > 0) & (F.col("sold_at") >= window_start))
    pairs = top_pairs(purchases, "transaction_id", "sku", limit).toDF(
        "sku_a", "sku_b", "baskets"
    )
    return top_n_rows(pairs, [F.desc("baskets"), "sku_a", "sku_b"], limit, "pair_rank")


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 product pairs most often bought together in the last 14 days of sales."""
    return top_product_pairs(RawTables(spark, data_dir)["pos_sales_lines"])

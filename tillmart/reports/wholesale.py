"""Reports on the wholesale ``orders`` and ``lineitem`` tables."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.times import timestamp_ntz_literal
from tillmart.functions.values import finite
from tillmart.operators.lists import collect_ordered_lists
from tillmart.sources.raw import RawTables


def pricing_summary(
    spark: SparkSession, data_dir: str, shipped_by: date = date(1998, 9, 2)
) -> DataFrame:
    """Aggregate quantities and prices shipped on or before ``shipped_by``, by return flag and line status."""
    next_midnight = timestamp_ntz_literal(
        datetime.combine(shipped_by + timedelta(days=1), time())
    )
    return (
        RawTables(spark, data_dir)["lineitem"]
        .where(F.col("l_shipdate") < next_midnight)
        .groupBy("l_returnflag", "l_linestatus")
        .agg(
            F.sum("l_quantity").alias("sum_qty"),
            F.sum("l_extendedprice").alias("sum_base_price"),
            F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias(
                "sum_disc_price"
            ),
            F.count("*").alias("count_order"),
        )
    )


def order_documents(orders: DataFrame) -> DataFrame:
    """Collect each customer's orders, sorted by order ID, into an ID list and a JSON array that omits null fields."""
    order_json = F.to_json(
        F.struct(
            F.col("o_orderkey").alias("order_id"),
            finite(F.col("o_totalprice")).alias("total"),
            F.col("o_orderstatus").alias("status"),
        ),
        {"ignoreNullFields": "true"},
    )
    projected_df = orders.select(
        "o_custkey", "o_orderkey", "o_totalprice", "o_orderstatus"
    )
    list_columns = {"order_ids": F.col("o_orderkey"), "documents": order_json}
    aggregated_df = collect_ordered_lists(
        projected_df, "o_custkey", ["o_orderkey"], list_columns
    )
    json_array = F.concat(F.lit("["), F.array_join("documents", ","), F.lit("]"))
    return aggregated_df.select(
        "o_custkey",
        F.col("rows").alias("order_count"),
        "order_ids",
        json_array.alias("orders_json"),
    )


def customer_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one JSON document and one sorted list of order IDs per customer."""
    return order_documents(RawTables(spark, data_dir)["orders"])


def orders_of_year(spark: SparkSession, data_dir: str, year: int = 1996) -> DataFrame:
    """Return a calendar year's orders and register them as the non-materialized temp view ``orders_<year>``."""
    start, end = (
        timestamp_ntz_literal(datetime(boundary_year, 1, 1))
        for boundary_year in (year, year + 1)
    )
    orders = RawTables(spark, data_dir)["orders"].select(
        "o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"
    )
    in_year = (F.col("o_orderdate") >= start) & (F.col("o_orderdate") < end)
    orders.where(in_year).createOrReplaceTempView(f"orders_{year}")
    return spark.table(f"orders_{year}")

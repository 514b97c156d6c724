"""Reports for store managers. Each report covers all stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.concurrency import run_concurrently
from tillmart.frames import get_max_value
from tillmart.functions.money import EXACT_AMOUNT, coalesce_zero, raw_line_net, total
from tillmart.functions.times import to_local_date, in_last_days
from tillmart.operators.dedupe import top_n_per_key
from tillmart.operators.lookups import lookup_join
from tillmart.operators.ranking import with_rank
from tillmart.plans.dimensions import PHYSICAL, current_products
from tillmart.plans.models import Models
from tillmart.reviews.sentiment import product_opinions, review_scores
from tillmart.storage.scratch import materialize
from tillmart.warehouse import TableSpec, Warehouse

STORE_RANKING = TableSpec("store_daily_rank")

RECENT_DAYS = 28
LOW_STOCK, CRITICAL_STOCK = 10, 5


def _recent_store_sales(models: Models, days: int, *columns: str) -> DataFrame:
    """Return physical store sales lines for the last ``days`` days, ending on the fact table's latest sale date."""
    sales_df, last_sale_date = run_concurrently(
        models.spark,
        lambda: models.store_sales("store_id", "sale_date", *columns),
        lambda: models.last_sale_date,
    )
    physical_stores_df = models.store_dimension.where(F.col("store_type") == PHYSICAL)
    recent_sales_df = sales_df.where(
        in_last_days(F.col("sale_date"), days, last_sale_date)
    )
    return lookup_join(recent_sales_df, physical_stores_df, ["store_id"], "left_semi")


def store_sales_trend(
    spark: SparkSession, data_dir: str, days: int = RECENT_DAYS
) -> DataFrame:
    """Return each store's daily net sales, margin and basket count over the last ``days`` days."""
    sales_df = _recent_store_sales(
        Models.open(spark, data_dir),
        days,
        "transaction_id",
        "net_amount",
        "margin_amount",
    )
    return sales_df.groupBy("store_id", "sale_date").agg(
        total("net_amount").alias("net_sales"),
        total("margin_amount").alias("margin"),
        F.count_distinct("transaction_id").alias("baskets"),
    )


def store_best_sellers(
    spark: SparkSession, data_dir: str, days: int = RECENT_DAYS, limit: int = 20
) -> DataFrame:
    """Return each store's top products by net sales over the last ``days`` days, with their review sentiment."""
    models = Models.open(spark, data_dir)
    sales_df, products_df, scores_df = run_concurrently(
        spark,
        lambda: _recent_store_sales(models, days, "sku", "net_amount"),
        lambda: models.product_dimension,
        lambda: review_scores(models),
    )
    sku_sales_df = (
        sales_df.dropna(subset="sku")
        .groupBy("store_id", "sku")
        .agg(total("net_amount").alias("net_sales"))
    )
    return (
        top_n_per_key(
            sku_sales_df,
            ["store_id"],
            [F.desc_nulls_last("net_sales"), F.asc("sku")],
            limit,
            "sales_rank",
        )
        .join(current_products(products_df), "sku", "left")
        .join(product_opinions(scores_df), "sku", "left")
        .select(
            "store_id",
            "sku",
            "sales_rank",
            "product_name",
            "net_sales",
            coalesce_zero("reviews", "bigint").alias("reviews"),
            F.round("mean_sentiment", 2).alias("avg_sentiment"),
        )
    )


def store_low_stock(spark: SparkSession, data_dir: str, limit: int = 25) -> DataFrame:
    """Return each store's low-stock products, ranked by live on-hand quantity, lowest first."""
    models = Models.open(spark, data_dir)
    low_stock_df = models.live_stock.where(F.col("on_hand") <= LOW_STOCK)
    order_by = [F.asc("on_hand"), F.desc("units_sold_since_open"), F.asc("sku")]
    return (
        top_n_per_key(low_stock_df, ["store_id"], order_by, limit, "stock_rank")
        .join(current_products(models.product_dimension), "sku", "left")
        .select(
            "store_id",
            "sku",
            "product_name",
            "on_hand",
            "units_sold_since_open",
            "last_sale_at",
            (F.col("on_hand") <= CRITICAL_STOCK).alias("is_critical"),
            "stock_rank",
        )
    )


def closing_stock(stock_movement: DataFrame) -> DataFrame:
    """Return each store's total units sold and its stock on the latest snapshot date across all stores.

    Stock is semi-additive and must not be summed across dates.
    """
    daily_stock_df = materialize(
        stock_movement.groupBy("store_id", "snapshot_date").agg(
            F.sum("closing_qty").alias("stock"),
            F.count("*").alias("skus"),
            F.sum("units_sold").alias("sold"),
        )
    )
    as_of_date = F.lit(get_max_value(daily_stock_df, "snapshot_date")).cast("date")
    is_latest = F.col("snapshot_date") == as_of_date
    return daily_stock_df.groupBy("store_id").agg(
        as_of_date.alias("as_of_date"),
        coalesce_zero(F.sum(F.when(is_latest, F.col("stock")))).alias("closing_stock"),
        coalesce_zero(F.sum(F.when(is_latest, F.col("skus"))), "bigint").alias(
            "skus_counted"
        ),
        coalesce_zero(F.sum("sold")).alias("units_sold"),
    )


def closing_stock_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing stock and units sold per store."""
    return closing_stock(Models.open(spark, data_dir).stock_movement)


def rank_stores(raw_lines: DataFrame) -> DataFrame:
    """Rank stores by net sales within each day, using raw purchase lines without cleaning or deduplication."""
    daily_sales_df = (
        raw_lines.where(F.col("qty") > 0)
        .groupBy(to_local_date("sold_at").alias("sale_date"), "store_id")
        .agg(
            F.sum(raw_line_net()).cast(EXACT_AMOUNT).alias("net_sales"),
            F.count_distinct("transaction_id").alias("baskets"),
        )
    )
    ranked_df = with_rank(
        materialize(daily_sales_df), ["sale_date"], "net_sales", "rank_in_day"
    )
    return ranked_df.withColumn("rank_in_day", F.col("rank_in_day").cast("int"))


def store_daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the daily store ranking."""
    raw_lines_df = Models.open(spark, data_dir).raw["pos_sales_lines"]
    return Warehouse.scratch(spark).publish(STORE_RANKING, rank_stores(raw_lines_df))

"""Recovery drill: corrupt a stored table, restore it from a backup, and modify a development copy."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import union_all
from tillmart.sources.raw import RawTables
from tillmart.storage.merge import delete_where, update_where
from tillmart.storage.scratch import materialize
from tillmart.warehouse import Warehouse

# Fraction of an order's price used as the estimated margin in the development copy.
ESTIMATED_MARGIN = 0.23

_TOTAL_COLUMNS = {"total_price": "o_totalprice", "total_margin": "est_margin"}


def compare_versions(
    versions: Mapping[str, DataFrame], total_columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per version with its row count, column count and the sum of each column in ``total_columns``.

    A total is null if the version does not have that column.
    """

    def summarize_version(name: str, df: DataFrame) -> DataFrame:
        sums = [
            (F.sum(column) if column in df.columns else F.lit(None))
            .cast("double")
            .alias(alias)
            for alias, column in total_columns.items()
        ]
        counts = F.count("*").alias("row_count"), F.lit(len(df.columns)).alias(
            "column_count"
        )
        return df.agg(F.lit(name).alias("version"), *counts, *sums)

    return union_all(summarize_version(name, df) for name, df in versions.items())


def orders_rewrite_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare totals of the orders table as loaded, after a bad update, after a restore, and in a modified copy."""
    warehouse = Warehouse.scratch(spark)
    orders, backup, dev_copy = map(
        warehouse.table, ("orders", "orders_backup", "orders_dev")
    )
    orders.overwrite(RawTables(spark, data_dir)["orders"])
    backup.overwrite(orders.read())

    update_where(orders, F.lit(True), {"o_totalprice": F.lit(0)})
    pre_restore = materialize(
        compare_versions(
            {"original": backup.read(), "updated": orders.read()}, _TOTAL_COLUMNS
        )
    )
    orders.overwrite(backup.read())

    dev_copy.overwrite(orders.read())
    delete_where(dev_copy, F.col("o_orderstatus") == "F")
    update_where(
        dev_copy, F.lit(True), {"est_margin": F.col("o_totalprice") * ESTIMATED_MARGIN}
    )
    return pre_restore.union(
        compare_versions(
            {"dev_copy": dev_copy.read(), "restored": orders.read()}, _TOTAL_COLUMNS
        )
    )

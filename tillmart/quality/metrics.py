"""Data quality metrics, computed in one pass per table and stored in a history table for drift monitoring."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.defaults import RUN_TIME
from tillmart.frames import union_all
from tillmart.functions.money import float_ratio
from tillmart.functions.times import seconds_since
from tillmart.plans.models import Models
from tillmart.storage.scratch import materialize
from tillmart.warehouse import Warehouse

METRICS_HISTORY = "data_metrics_history"

# A metric maps a column to an aggregate expression.
Metric = Callable[[Column], Column]
# Metrics to compute, by table and column. Use ``*`` as the column for table-level metrics.
MetricsConfig = Mapping[str, Mapping[str, Sequence[str]]]

MONITORED_METRICS: MetricsConfig = {
    "pos_sales_lines": {
        "*": ["row_count"],
        "_loaded_at": ["freshness"],
        "store_id": ["null_count"],
        "loyalty_id": ["null_percent", "blank_count", "unique_count"],
    },
    "sales_fact_build": {
        "*": ["row_count"],
        "sales_line_key": ["duplicate_count"],
        "store_region": ["null_count"],
        "net_amount": ["min", "max", "avg", "stddev", "negative_non_return"],
    },
}

CUSTOM_METRICS: Mapping[str, Metric] = {
    "negative_non_return": lambda amount: F.count_if(
        (amount < 0) & ~F.col("is_return")
    ),
}


def standard_metrics(now: datetime) -> dict[str, Metric]:
    """Return the built-in metrics that apply to any table."""
    return {
        "row_count": lambda _: F.count("*"),
        "freshness": lambda column: seconds_since(F.max(column), now),
        "null_count": lambda column: F.count_if(column.isNull()),
        "null_percent": lambda column: float_ratio(
            100 * F.count_if(column.isNull()), F.count("*")
        ),
        "blank_count": lambda column: F.count_if(F.trim(column) == ""),
        "unique_count": F.count_distinct,
        "duplicate_count": lambda column: F.count("*") - F.count_distinct(column),
        "min": F.min,
        "max": F.max,
        "avg": lambda column: float_ratio(F.sum(column), F.count(column)),
        "stddev": F.stddev_samp,
    }


def measure(
    tables: Mapping[str, DataFrame],
    config: MetricsConfig,
    metrics: Mapping[str, Metric],
) -> DataFrame:
    """Compute the configured metrics, returning one row per table, column and metric."""

    def build_metric_struct(column: str, metric: str) -> Column:
        value = metrics[metric](F.col(column)).cast("double")
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(metric).alias("metric"),
            value.alias("metric_value"),
        )

    def compute_table_metrics(table: str) -> DataFrame:
        metric_exprs = [
            build_metric_struct(column, metric)
            for column, names in config[table].items()
            for metric in names
        ]
        aggregated_df = tables[table].agg(F.array(*metric_exprs).alias("readings"))
        return aggregated_df.select(
            F.lit(table).alias("table_name"), F.inline("readings")
        )

    return union_all(map(compute_table_metrics, config))


def record_metrics(models: Models, warehouse: Warehouse, now: datetime) -> DataFrame:
    """Compute metrics for the two largest tables, append them to the history table and return the new rows."""
    tables = {
        "pos_sales_lines": models.raw["pos_sales_lines"],
        "sales_fact_build": models.sales(
            "sales_line_key", "store_region", "net_amount", "is_return"
        ),
    }
    metrics_df = measure(
        tables, MONITORED_METRICS, {**standard_metrics(now), **CUSTOM_METRICS}
    )
    timestamped_df = materialize(metrics_df.withColumn("measured_at", F.lit(now)))
    warehouse.table(METRICS_HISTORY).append(timestamped_df)
    return timestamped_df


def data_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the current run's metrics in a scratch history table and return them."""
    return record_metrics(
        Models.open(spark, data_dir), Warehouse.scratch(spark), RUN_TIME
    ).drop("measured_at")

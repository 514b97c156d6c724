"""Exact rank-based metrics and metric logging for holdout evaluation."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.frames import literal_frame
from tillmart.operators.lookups import lookup_join
from tillmart.operators.ranking import with_global_row_number
from tillmart.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_QUALITY = "model_quality"


def with_mean_rank(df: DataFrame, value_col: str, key: str, rank_col: str) -> DataFrame:
    """Add the ascending rank of non-null ``value_col``, giving ties their average rank. ``key`` must be unique."""
    numbered = with_global_row_number(
        df.select(value_col, key), [value_col, key], "position"
    )
    return lookup_join(
        df,
        numbered.groupBy(value_col).agg(F.avg("position").alias(rank_col)),
        [value_col],
    )


def area_under_roc(
    df: DataFrame, score_col: str, label_col: str, key: str
) -> float | None:
    """Compute ROC AUC: the probability that a positive example scores higher than a negative one."""
    positives = F.count_if(label_col).cast("double")
    negatives = F.count_if(~F.col(label_col))
    u_statistic = (
        F.sum(F.when(F.col(label_col), F.col("rank"))) - positives * (positives + 1) / 2
    )
    return (
        with_mean_rank(df, score_col, key, "rank")
        .agg(F.try_divide(u_statistic, positives * negatives))
        .first()[0]
    )


def rank_correlation(df: DataFrame, x_col: str, y_col: str, key: str) -> float | None:
    """Return the Spearman correlation of two columns, or None if either is constant."""
    ranked = with_mean_rank(df, x_col, key, "x").join(
        with_mean_rank(df, y_col, key, "y").select(key, "y"), key
    )
    return ranked.agg(
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    ).first()[0]


def report_quality(
    warehouse: Warehouse, model_name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's holdout metrics and append them to the model quality table."""
    log.info("%s on the held-out period: %s", model_name, dict(metrics))
    rows = [
        (model_name, name, None if value is None else float(value))
        for name, value in metrics.items()
    ]
    metrics_df = literal_frame(
        warehouse.spark, rows, "model string, metric string, value double"
    )
    warehouse.table(MODEL_QUALITY).append(
        metrics_df.withColumn("measured_at", F.current_timestamp())
    )

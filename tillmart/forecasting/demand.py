"""Daily demand forecasting per store and category.

A forecast is the series' level multiplied by its store's day-of-week seasonal index. The level is an
exponentially weighted mean. Seasonality is pooled across a store's categories, because a single series is
too sparse to estimate it, and is shrunk towards 1 for low-volume stores.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.forecasting.evaluation import report_quality
from tillmart.functions.money import coalesce_zero, total
from tillmart.plans.dimensions import UNKNOWN
from tillmart.plans.models import Models
from tillmart.storage.scratch import materialize
from tillmart.warehouse import Warehouse

DEMAND_FORECAST = "demand_forecast"
SERIES_KEYS = ["store_id", "category"]

HORIZON_DAYS = 14
LEVEL_HALF_LIFE_DAYS = 56
# Unit volume at which a weekday's observed seasonality has the same weight as the no-seasonality prior.
PATTERN_PRIOR_UNITS = 50


def build_daily_series(
    store_sales: DataFrame, products: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return zero-filled daily ``units`` through ``last_day`` for each series that starts before ``first_day``."""
    daily_units = materialize(
        store_sales.dropna(subset=["store_id", "sale_date"])
        .join(products.select("product_sk", "category"), "product_sk", "left")
        .fillna({"category": UNKNOWN})
        .groupBy(*SERIES_KEYS, F.col("sale_date").alias("day"))
        .agg(total("quantity").alias("units"))
    )
    start_dates = (
        daily_units.groupBy(*SERIES_KEYS)
        .agg(F.min("day").alias("start"))
        .where(F.col("start") < first_day)
    )
    date_spine = start_dates.select(
        *SERIES_KEYS, F.explode(F.sequence("start", F.lit(last_day))).alias("day")
    )
    return date_spine.join(daily_units, [*SERIES_KEYS, "day"], "left").withColumn(
        "units", coalesce_zero("units")
    )


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(28,9)")).cast("double")


def forecast(series: DataFrame, first_day: date) -> DataFrame:
    """Forecast gap-free daily series from ``first_day`` onwards, using only earlier data."""
    with_weekday = series.withColumn("weekday", F.weekday("day"))
    history = with_weekday.where(F.col("day") < first_day)
    units = F.col("units").cast("double")

    weight = F.pow(
        F.lit(0.5), F.datediff(F.lit(first_day), "day") / LEVEL_HALF_LIFE_DAYS
    )
    levels = history.groupBy(*SERIES_KEYS).agg(
        F.greatest(_exact_sum(weight * units) / _exact_sum(weight), F.lit(0.0)).alias(
            "level"
        ),
        (_exact_sum(units) / F.count("*")).alias("mean"),
    )

    def sum_with_prior(amount: Column) -> Column:
        return F.greatest(_exact_sum(amount), F.lit(0.0)) + PATTERN_PRIOR_UNITS

    seasonal_indices = (
        history.join(levels, SERIES_KEYS)
        .groupBy("store_id", "weekday")
        .agg((sum_with_prior(units) / sum_with_prior(F.col("mean"))).alias("pattern"))
    )
    return (
        with_weekday.where(F.col("day") >= first_day)
        .join(levels, SERIES_KEYS)
        .join(seasonal_indices, ["store_id", "weekday"], "left")
        .select(
            *SERIES_KEYS,
            F.col("day").alias("forecast_date"),
            (F.col("level") * F.coalesce("pattern", F.lit(1.0))).alias(
                "forecast_units"
            ),
            F.col("units").alias("actual_units"),
        )
    )


def publish_demand_forecast(
    models: Models,
    warehouse: Warehouse,
    first_day: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Overwrite the demand forecast and record its RMSE and bias against actual units."""
    store_sales = models.store_sales("store_id", "sale_date", "product_sk", "quantity")
    last_day = first_day + timedelta(days=horizon_days - 1)
    series = materialize(
        build_daily_series(store_sales, models.product_dimension, first_day, last_day)
    )
    published = warehouse.publish(DEMAND_FORECAST, forecast(series, first_day))
    error = F.col("forecast_units") - F.col("actual_units")
    metrics = published.agg(
        F.sqrt(F.avg(error * error)).alias("root_mean_squared_error"),
        F.avg(error).alias("bias"),
    )
    report_quality(warehouse, DEMAND_FORECAST, metrics.first().asDict())
    return published


def demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 12, 18)
) -> DataFrame:
    """Return two weeks of forecast and actual daily units per store and category."""
    return publish_demand_forecast(
        Models.open(spark, data_dir), Warehouse.scratch(spark), first_day
    )

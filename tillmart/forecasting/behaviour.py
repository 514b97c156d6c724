"""Point-in-time behavioural features and labels for the churn and customer value models.

The training cutoff is one horizon before the prediction date, so all training labels are known by that
date and there is no data leakage.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.keys import UNKNOWN_KEY
from tillmart.functions.money import coalesce_zero
from tillmart.plans.dimensions import ONLINE
from tillmart.storage.scratch import materialize

HORIZON_DAYS = 30
SALES_COLUMNS = ("customer_id", "sale_date", "quantity", "net_amount", "sales_channel")


@dataclass(frozen=True)
class BehaviourFeatures:
    """The ``training`` and ``scoring`` datasets, each with one row per customer who purchased before its cutoff.

    ``future_visits`` and ``future_net`` are labels for the horizon after the cutoff. A visit is a day with a purchase.
    """

    training: DataFrame
    scoring: DataFrame

    @classmethod
    def observe(cls, sales: DataFrame, predict_from: date) -> Self:
        """Aggregate the sales fact into features and labels for both cutoffs in a single pass."""
        training_cutoff = predict_from - timedelta(days=HORIZON_DAYS)
        is_purchase = F.col("quantity") > 0
        is_visit = F.col("visited")
        age_days = F.datediff("cutoff", "sale_date")
        before_cutoff = age_days > 0
        in_horizon = age_days.between(1 - HORIZON_DAYS, 0)
        df = materialize(
            sales.where(F.col("customer_id") != UNKNOWN_KEY)
            .groupBy("customer_id", "sale_date")
            .agg(
                F.bool_or(is_purchase).alias("visited"),
                F.bool_or(is_purchase & (F.col("sales_channel") == ONLINE)).alias(
                    "online"
                ),
                F.sum("net_amount").alias("net"),
            )
            .withColumn("cutoff", F.explode(F.lit([training_cutoff, predict_from])))
            .groupBy("cutoff", "customer_id")
            .agg(
                F.count_if(before_cutoff & is_visit).alias("visits"),
                F.count_if(age_days.between(1, HORIZON_DAYS) & is_visit).alias(
                    "recent_visits"
                ),
                F.count_if(before_cutoff & F.col("online")).alias("online_visits"),
                F.min(F.when(before_cutoff & is_visit, age_days)).alias("recency"),
                F.max(F.when(before_cutoff & is_visit, age_days)).alias("tenure"),
                coalesce_zero(F.sum(F.when(before_cutoff, F.col("net")))).alias(
                    "past_net"
                ),
                F.count_if(in_horizon & is_visit).alias("future_visits"),
                coalesce_zero(F.sum(F.when(in_horizon, F.col("net")))).alias(
                    "future_net"
                ),
            )
            .where(F.col("visits") > 0)
        )
        return cls(
            df.where(F.col("cutoff") == training_cutoff),
            df.where(F.col("cutoff") == predict_from),
        )

    def predict(self, label: Column, family: str, default: float) -> Column:
        """Fit a ``binomial`` or ``poisson`` GLM to ``label`` and return its prediction as a column expression.

        Coefficients are rounded to six decimal places so that scores do not depend on task completion order.
        Fitting is skipped for an empty training set (predicts ``default``) or a constant label (predicts that value).
        """
        mean, variance = self.training.agg(F.avg(label), F.var_pop(label)).first()
        if not variance:
            return F.lit(default if mean is None else mean)
        features = _feature_columns()
        feature_names = [f"x{index}" for index in range(len(features))]
        training_df = self.training.select(label.cast("double"), *features).toDF(
            "label", *feature_names
        )
        regression = GeneralizedLinearRegression(family=family, regParam=1e-3)
        model = regression.fit(
            VectorAssembler(inputCols=feature_names, outputCol="features").transform(
                training_df
            )
        )
        intercept, *weights = (
            round(float(weight), 6) for weight in (model.intercept, *model.coefficients)
        )
        score = intercept + sum(
            feature * weight for feature, weight in zip(features, weights, strict=True)
        )
        return 1 / (1 + F.exp(-score)) if family == "binomial" else F.exp(score)


def _feature_columns() -> Sequence[Column]:
    """Return the model features. Rates and recent counts, unlike totals, are comparable across history lengths."""
    active_days = F.col("tenure") - F.col("recency")
    visit_rate = F.col("visits") / (active_days + HORIZON_DAYS / 2)
    missed_visits = visit_rate * F.col("recency")
    return [
        F.log(visit_rate),
        F.log1p(missed_visits),
        F.log1p("recency"),
        F.col("recency") / HORIZON_DAYS,
        F.log1p("recent_visits"),
        F.col("online_visits") / F.col("visits"),
    ]

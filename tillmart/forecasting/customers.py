"""Customer churn and spend prediction over a 30-day horizon."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.defaults import HOLDOUT_START
from tillmart.forecasting.behaviour import (
    HORIZON_DAYS,
    SALES_COLUMNS,
    BehaviourFeatures,
)
from tillmart.forecasting.evaluation import (
    area_under_roc,
    rank_correlation,
    report_quality,
)
from tillmart.plans.models import Models
from tillmart.warehouse import Warehouse

CHURN_SCORES = "churn_scores"
VALUE_FORECAST = "customer_value_forecast"

_PRIOR_VISIT_CANDIDATES = (1, 2, 4, 8, 16)


def churn_probabilities(behaviour: BehaviourFeatures) -> DataFrame:
    """Predict churn (no purchase in the horizon) by logistic regression, returning probabilities and actual labels."""
    churned = F.col("future_visits") == 0
    probability = behaviour.predict(churned.cast("int"), "binomial", default=0.5)
    return behaviour.scoring.select(
        "customer_id", probability.alias("churn_probability"), churned.alias("churned")
    )


def _smoothed_spend_per_visit(behaviour: BehaviourFeatures) -> Column:
    """Return each customer's spend per visit, shrunk towards a population prior.

    Averages over a few visits are noisy. The prior's weight, in pseudo-visits, is chosen to minimize mean
    squared log error on the training set.
    """
    spend = F.greatest("past_net", F.lit(0)).cast("double")
    visits = F.col("visits")
    prior_spend = (
        behaviour.scoring.agg(
            F.round(F.expm1(F.avg(F.log1p(spend / visits))), 2)
        ).first()[0]
        or 0.0
    )
    estimates = [
        (spend + weight * prior_spend) / (visits + weight)
        for weight in _PRIOR_VISIT_CANDIDATES
    ]
    label = F.log1p(F.greatest("future_net", F.lit(0)) / F.col("future_visits"))
    retained = behaviour.training.where(F.col("future_visits") > 0)
    errors = retained.agg(
        *[F.round(F.avg((F.log1p(estimate) - label) ** 2), 6) for estimate in estimates]
    ).first()
    return estimates[0 if None in tuple(errors) else errors.index(min(errors))]


def expected_values(behaviour: BehaviourFeatures) -> DataFrame:
    """Return each customer's predicted and actual net sales over the horizon.

    The prediction is expected visits, from a Poisson regression, multiplied by expected spend per visit.
    """
    visits = F.least(
        behaviour.predict(F.col("future_visits"), "poisson", default=1.0),
        F.lit(HORIZON_DAYS),
    )
    predicted = (visits * _smoothed_spend_per_visit(behaviour)).alias("predicted_net")
    return behaviour.scoring.select(
        "customer_id", predicted, F.col("future_net").alias("actual_net")
    )


def publish_churn_scores(
    behaviour: BehaviourFeatures, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the churn scores and record their evaluation metrics."""
    scores = warehouse.publish(CHURN_SCORES, churn_probabilities(behaviour))
    predicted, actual = scores.agg(
        F.avg("churn_probability"), F.avg(F.col("churned").cast("int"))
    ).first()
    auc = area_under_roc(scores, "churn_probability", "churned", "customer_id")
    metrics = {
        "area_under_roc": auc,
        "predicted_share": predicted,
        "actual_share": actual,
    }
    report_quality(warehouse, CHURN_SCORES, metrics)
    return scores


def publish_value_forecast(
    behaviour: BehaviourFeatures, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the customer value forecast and record its evaluation metrics."""
    predictions = warehouse.publish(VALUE_FORECAST, expected_values(behaviour))
    predicted, actual = predictions.agg(
        F.sum("predicted_net"), F.sum("actual_net")
    ).first()
    spearman = rank_correlation(
        predictions, "predicted_net", "actual_net", "customer_id"
    )
    metrics = {
        "spearman": spearman,
        "predicted_total": predicted,
        "actual_total": actual,
    }
    report_quality(warehouse, VALUE_FORECAST, metrics)
    return predictions


def churn_scores(
    spark: SparkSession, data_dir: str, predict_from: date = HOLDOUT_START
) -> DataFrame:
    """Return each customer's churn probability and actual label for the 30 days starting at ``predict_from``."""
    behaviour = BehaviourFeatures.observe(
        Models.open(spark, data_dir).sales(*SALES_COLUMNS), predict_from
    )
    return publish_churn_scores(behaviour, Warehouse.scratch(spark))


def customer_value_forecast(
    spark: SparkSession, data_dir: str, predict_from: date = HOLDOUT_START
) -> DataFrame:
    """Return each customer's predicted and actual net sales for the 30 days starting at ``predict_from``."""
    behaviour = BehaviourFeatures.observe(
        Models.open(spark, data_dir).sales(*SALES_COLUMNS), predict_from
    )
    return publish_value_forecast(behaviour, Warehouse.scratch(spark))

"""Test forecasts on a holdout period and check for data leakage."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import day, line, make_raw_tables
from tests.support import rows_of
from tillmart.defaults import HOLDOUT_START
from tillmart.forecasting import customers, demand
from tillmart.forecasting.behaviour import SALES_COLUMNS, BehaviourFeatures
from tillmart.forecasting.evaluation import MODEL_QUALITY
from tillmart.frames import literal_frame
from tillmart.plans.models import Models
from tillmart.storage.scratch import materialize


@pytest.fixture(scope="module")
def sales(spark, sample):
    return materialize(Models.open(spark, sample).sales(*SALES_COLUMNS))


@pytest.fixture(scope="module")
def behaviour(sales):
    return BehaviourFeatures.observe(sales, HOLDOUT_START)


def read_model_metrics(warehouse) -> dict[str, float]:
    return dict(rows_of(warehouse.table(MODEL_QUALITY).read(), "metric", "value"))


def test_predictions_are_independent_of_holdout_sales_and_partitioning(
    sales, behaviour, many_tasks
):
    pre_holdout_features = BehaviourFeatures.observe(
        sales.where(F.col("sale_date") < HOLDOUT_START), HOLDOUT_START
    )
    for predict in (customers.churn_probabilities, customers.expected_values):
        assert [row[:2] for row in rows_of(predict(pre_holdout_features))] == [
            row[:2] for row in rows_of(predict(behaviour))
        ]


def test_customers_get_fallback_predictions_without_training_data(spark):
    rows = [
        ("C1", day("11-20"), 1, 10),
        ("C2", day("11-21"), 1, None),
        ("C3", None, 1, 5),
        ("C4", day("11-01"), -1, -5),
    ]
    sales_df = literal_frame(
        spark, rows, "customer_id string, sale_date date, quantity int, net_amount int"
    )
    features = BehaviourFeatures.observe(
        sales_df.withColumn("sales_channel", F.lit("STORE")), HOLDOUT_START
    )
    assert rows_of(customers.churn_probabilities(features)) == [
        ("C1", 0.5, True),
        ("C2", 0.5, True),
    ]
    assert all(
        0 < predicted < 10
        for _, predicted, _ in rows_of(customers.expected_values(features))
    )


@pytest.mark.parametrize("shoppers", [2, 29, 30])
def test_regression_fits_with_few_customers(spark, shoppers):
    visit_dates = {False: ["09-05"], True: ["10-10", "10-25", "11-10", "11-25"]}
    rows = [
        (f"C{i:02}", day(visit_date) - timedelta(i % 4), 1, 10)
        for i in range(shoppers)
        for visit_date in visit_dates[i % 2 == 1]
    ]
    sales_df = literal_frame(
        spark, rows, "customer_id string, sale_date date, quantity int, net_amount int"
    )
    features = BehaviourFeatures.observe(
        sales_df.withColumn("sales_channel", F.lit("STORE")), HOLDOUT_START
    )
    lapsed_row, active_row, *_ = rows_of(customers.churn_probabilities(features))
    assert lapsed_row[1] > 0.5 > active_row[1]
    lapsed_row, active_row, *_ = rows_of(customers.expected_values(features))
    assert lapsed_row[1] < active_row[1]


def test_demand_forecast_captures_weekly_seasonality_and_is_non_negative(
    spark, warehouse
):
    saturday_sales = [
        line(f"T{week}", f"{day('09-06') + timedelta(weeks=week):%m-%d}", qty=700)
        for week in range(8)
    ]
    other_sales = [
        line("R1", store_id="S002", qty=-3),
        line("T-late", "11-04", qty=9999),
        line("T-new", "11-04", store_id="S003"),
    ]
    models = Models(
        make_raw_tables(spark, pos_sales_lines=saturday_sales + other_sales)
    )
    forecast_df = demand.publish_demand_forecast(
        models, warehouse, day("11-01"), horizon_days=7
    )
    forecast_units = {
        row[:2]: row[2]
        for row in rows_of(forecast_df, "store_id", "forecast_date", "forecast_units")
    }
    assert len(forecast_units) == 14
    assert (
        forecast_units["S001", day("11-01")]
        > 600
        > 10
        > forecast_units["S001", day("11-04")]
    )
    assert forecast_units["S002", day("11-01")] == 0

"""Build the customer journeys used as input to the data-driven attribution models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.concurrency import run_concurrently
from tillmart.frames import union_all
from tillmart.plans.models import Models
from tillmart.plans.touches import touches_before_orders
from tillmart.storage.scratch import materialize


def build_journey_steps(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Return one row per touchpoint per journey. Journeys are keyed by (``converted``, ``journey``).

    A converting journey contains the touchpoints preceding one order and carries its ``order_net``. A non-converting
    journey contains all of a customer's touchpoints that are not matched to an order. ``touches`` is read twice.
    """
    step_columns = ("touched_at", "touchpoint_id", "channel")
    order_touches = touches_before_orders(orders, touches)
    converting = materialize(
        order_touches.select(
            F.col("order_id").alias("journey"), *step_columns, "order_net"
        )
    )
    non_converting = (
        touches.where(F.col("touched_at").isNotNull())
        .join(
            converting.select("touchpoint_id").distinct(), "touchpoint_id", "left_anti"
        )
        .withColumnRenamed("channel_code", "channel")
        .select(F.col("customer_id").alias("journey"), *step_columns)
    )
    return union_all(
        [
            converting.withColumn("converted", F.lit(True)),
            non_converting.withColumn("converted", F.lit(False)),
        ]
    )


def load_journey_steps(models: Models) -> DataFrame:
    """Build journey steps from all online orders and marketing touchpoints."""
    touches = models.touches.select(
        "customer_id", "touchpoint_id", "touched_at", "channel_code", "campaign_id"
    )
    return build_journey_steps(
        *run_concurrently(
            models.spark, lambda: models.paying_orders, lambda: materialize(touches)
        )
    )

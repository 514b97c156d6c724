"""Complaint topic classification and suggested store actions for one-star reviews."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.defaults import HOLDOUT_START
from tillmart.functions.times import to_local_date
from tillmart.operators.lookups import lookup_join
from tillmart.plans.models import Models
from tillmart.reviews import classifier
from tillmart.storage.scratch import materialize

# Seed keywords that identify each complaint topic without any training data.
TOPIC_KEYWORDS = {
    "product quality": (
        "broke",
        "broken",
        "cracked",
        "defective",
        "faulty",
        "flimsy",
        "material",
        "quality",
    ),
    "delivery": (
        "arrived",
        "courier",
        "delayed",
        "delivery",
        "late",
        "lost",
        "parcel",
        "shipment",
    ),
    "price": (
        "bill",
        "charged",
        "cost",
        "expensive",
        "money",
        "overpriced",
        "paid",
        "price",
    ),
    "customer service": (
        "agent",
        "clerk",
        "hotline",
        "ignored",
        "manager",
        "rude",
        "staff",
        "support",
    ),
}

# Action templates per topic: (one-off complaint, recurring complaint).
ACTION_TEMPLATES = {
    "product quality": (
        "Offer a replacement or refund and check the shelf stock of {sku} for the same fault.",
        "Hold back {sku} for inspection and raise its {count} quality complaints with the supplier.",
    ),
    "delivery": (
        "Trace this shipment of {sku} with the courier and refund the delivery charge.",
        "Review how {sku} is packed and dispatched, as it has drawn {count} delivery complaints.",
    ),
    "price": (
        "Check that the shelf and till prices of {sku} agree and refund any overcharge.",
        "Ask the pricing team to review {sku}, as it has drawn {count} price complaints.",
    ),
    "customer service": (
        "Have a manager call the customer to apologise and settle their issue with {sku}.",
        "Brief the team on handling questions about {sku}, as it has drawn {count} service complaints.",
    ),
}
NO_TEXT_ACTION_TEMPLATE = "Contact the customer to learn what went wrong with {sku}."

# Minimum number of complaints per product and topic for an issue to count as recurring.
RECURRING_THRESHOLD = 3


def train_topic_model(
    reviews: DataFrame, cutoff_date: date = HOLDOUT_START
) -> DataFrame:
    """Train the topic classifier on staff-labelled reviews created before ``cutoff_date``."""
    training_df = reviews.where(to_local_date("created_at") < cutoff_date)
    return classifier.train(
        training_df.select("review_text", "topic").toDF("text", "label"), TOPIC_KEYWORDS
    )


def with_topic(
    df: DataFrame, model: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return the passthrough columns and the most likely ``topic`` for each ``text``, or null if it is blank."""
    max_score = F.array_max("scores")
    topic = F.coalesce(
        *[
            F.when(F.col("scores")[index] == max_score, name)
            for index, name in enumerate(TOPIC_KEYWORDS)
        ]
    )
    return classifier.score(df, model, len(TOPIC_KEYWORDS), passthrough_columns).select(
        *passthrough_columns, topic.alias("topic")
    )


def classify_complaints(reviews: DataFrame, model: DataFrame) -> DataFrame:
    """Return reviews rated two stars or lower with their predicted topic and staff label, if any."""
    complaints = reviews.where(F.col("rating") <= 2).withColumnsRenamed(
        {"review_text": "text", "topic": "staff_topic"}
    )
    classified_df = with_topic(
        complaints, model, ["review_id", "sku", "rating", "staff_topic"]
    )
    return classified_df.select("review_id", "sku", "rating", "topic", "staff_topic")


def suggest_actions(complaints: DataFrame) -> DataFrame:
    """Suggest an action for each one-star complaint, based on its topic and how often it recurs for the product."""
    complaint_counts = complaints.groupBy("sku", "topic").agg(
        F.count("*").alias("similar_complaints")
    )
    is_recurring = F.col("similar_complaints") >= RECURRING_THRESHOLD
    topic_cases = [
        F.when(
            F.col("topic") == topic,
            F.when(is_recurring, recurring_template).otherwise(one_off_template),
        )
        for topic, (one_off_template, recurring_template) in ACTION_TEMPLATES.items()
    ]
    template = F.coalesce(*topic_cases, F.lit(NO_TEXT_ACTION_TEMPLATE))
    template_with_count = F.replace(
        template, F.lit("{count}"), F.col("similar_complaints").cast("string")
    )
    action = F.replace(
        template_with_count, F.lit("{sku}"), F.coalesce("sku", F.lit("the product"))
    )
    return (
        lookup_join(
            complaints.where(F.col("rating") == 1), complaint_counts, ["sku", "topic"]
        )
        .fillna({"similar_complaints": 1})
        .select(
            "review_id",
            "sku",
            "topic",
            "similar_complaints",
            action.alias("suggested_action"),
        )
    )


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify low-rated reviews into four complaint topics based on their text."""
    reviews = Models.open(spark, data_dir).reviews
    return classify_complaints(reviews, train_topic_model(reviews))


def review_action_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a suggested action for the store team for each one-star review."""
    return suggest_actions(materialize(complaint_topics(spark, data_dir)))

"""Tests for review models, including holdout evaluation. The inline reviews are synthetic."""

import re
from collections import Counter

import pytest

from tests.builders import at, document, make_raw_tables
from tests.support import rows_of, run_reference_query
from tillmart.defaults import HOLDOUT_START
from tillmart.plans.models import Models
from tillmart.reviews import complaints, summaries


@pytest.fixture(scope="module")
def staged(sample):
    return (
        run_reference_query(sample, "stage_reviews").to_pandas().set_index("review_id")
    )


def make_reviews(spark, *texts_and_ratings, first_id: int = 0):
    rows = [
        document(
            review_id=f"R{review_no}",
            sku="A",
            review_text=text,
            rating=rating,
            created_at=at("12-05"),
        )
        for review_no, (text, rating) in enumerate(texts_and_ratings, first_id)
    ]
    return Models(make_raw_tables(spark, review_docs=rows)).reviews


def test_predicted_topics_match_staff_labels_on_holdout(spark, sample, staged):
    predictions = (
        complaints.complaint_topics(spark, sample).toPandas().set_index("review_id")
    )
    assert set(predictions.index) == set(staged.index[staged.rating <= 2])
    assert set(predictions.topic.dropna()) == set(complaints.TOPIC_KEYWORDS)
    holdout = predictions[
        staged.created_at[predictions.index] >= str(HOLDOUT_START)
    ].dropna(subset=["topic", "staff_topic"])
    assert len(holdout) >= 20
    assert (holdout.topic == holdout.staff_topic).mean() >= 0.8


def test_suggested_actions_match_topic_and_escalate_recurring_complaints(spark):
    reviews_df = make_reviews(
        spark,
        ("It broke.", 1),
        ("Flimsy", 2),
        ("Cracked", 2),
        ("Parcel was late", 1),
        (" ", 1),
        ("Fine", 5),
    )
    actions_df = complaints.suggest_actions(
        complaints.classify_complaints(
            reviews_df, complaints.train_topic_model(reviews_df)
        )
    )
    assert rows_of(actions_df, "review_id", "suggested_action") == [
        (
            "R0",
            "Hold back A for inspection and raise its 3 quality complaints with the supplier.",
        ),
        (
            "R3",
            "Trace this shipment of A with the courier and refund the delivery charge.",
        ),
        ("R4", "Contact the customer to learn what went wrong with A."),
    ]


def test_summaries_are_short_and_quote_only_reviews_of_same_product(
    spark, sample, staged
):
    text_by_sku = dict(
        rows_of(run_reference_query(sample, "review_digest"), "sku", "all_text")
    )
    summary_rows = summaries.review_summaries(spark, sample).collect()
    assert {row.sku: row.reviews for row in summary_rows} == {
        sku: n for sku, n in Counter(staged.sku).items() if sku in text_by_sku
    }
    for row in summary_rows:
        quotes = re.findall(r'\): "(.*?)"\.(?: Most|$)', row.summary)
        assert quotes and all(quote in text_by_sku[row.sku] for quote in quotes)
        assert len(row.summary) < 500

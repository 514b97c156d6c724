"""Review digests and extractive summaries for frequently reviewed products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.concurrency import run_concurrently
from tillmart.functions.money import rounded_ratio
from tillmart.operators.lists import collect_ordered_lists
from tillmart.operators.lookups import lookup_join
from tillmart.plans.models import Models
from tillmart.reviews.complaints import train_topic_model, with_topic
from tillmart.reviews.sentiment import train_sentiment, with_sentiment

MIN_REVIEWS = 8

# Minimum absolute sentiment score for a sentence to count as praise or criticism.
SENTIMENT_THRESHOLD = 0.4
# When sentences tie on mention count, prefer quoting one no longer than this.
QUOTE_LENGTH = 160

_SENTENCE_END_PATTERN = r"(?<![.!?])[.!?]++(?:\s++|\z)|[\r\n]++"


def _frequently_reviewed_products(reviews: DataFrame, min_reviews: int) -> DataFrame:
    valid_rating = F.when(F.col("rating").between(1, 5), F.col("rating"))
    return (
        reviews.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(
            F.count("*").alias("reviews"),
            rounded_ratio(
                F.sum(valid_rating), F.count(valid_rating), 1, precision=2
            ).alias("avg_rating"),
        )
        .where(F.col("reviews") >= min_reviews)
    )


def digest(reviews: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Concatenate the full review texts of each frequently reviewed product, newest first."""
    review_texts = reviews.select("sku", "created_at", "review_id", "review_text")
    eligible_reviews = lookup_join(
        review_texts,
        _frequently_reviewed_products(reviews, min_reviews),
        ["sku"],
        "left_semi",
    )
    newest_first = [F.desc_nulls_last("created_at"), "review_id"]
    aggregated_df = collect_ordered_lists(
        eligible_reviews, "sku", newest_first, {"texts": F.col("review_text")}
    )
    return aggregated_df.select(
        "sku",
        F.col("rows").alias("reviews"),
        F.array_join("texts", " ").alias("all_text"),
    )


def _extract_distinct_sentences(reviews: DataFrame) -> DataFrame:
    """Return each product's distinct sentences as lowercase ``text``, with a count and an original-case quote."""
    sentences = reviews.select(
        "sku",
        F.explode(F.split("review_text", _SENTENCE_END_PATTERN)).alias("sentence"),
    )
    trimmed_sentence = F.trim("sentence")
    return (
        sentences.where(trimmed_sentence.rlike(r"\p{L}"))
        .groupBy("sku", F.lower(trimmed_sentence).alias("text"))
        .agg(F.count("*").alias("mentions"), F.max(trimmed_sentence).alias("quote"))
    )


def _format_topic_summary(prefix: str, topic_stats: Column) -> Column:
    mentions = topic_stats["mentions"]
    mentions_text = F.concat(
        mentions.cast("string"), F.when(mentions == 1, " remark").otherwise(" remarks")
    )
    quote = F.concat(F.lit(': "'), topic_stats["quote"], F.lit('"'))
    return F.concat(
        F.lit(f"{prefix} "),
        topic_stats["topic"],
        F.lit(" ("),
        mentions_text,
        F.lit(")"),
        quote,
        F.lit("."),
    )


def summarise_reviews(
    reviews: DataFrame,
    sentiment_model: DataFrame,
    topic_model: DataFrame,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Build a short ``summary`` per product with its rating and its most praised and most criticised topics.

    Review sentences are classified by sentiment and topic. The top positive and negative topics are each
    illustrated with their most frequent sentence, so the summary only contains claims made in the reviews.
    """
    products = _frequently_reviewed_products(reviews, min_reviews)
    sentences = _extract_distinct_sentences(
        lookup_join(reviews, products, ["sku"], "left_semi")
    )
    non_neutral_df = with_sentiment(
        sentences, sentiment_model, sentences.columns
    ).where(F.abs("sentiment") >= SENTIMENT_THRESHOLD)
    quote_sort_key = F.struct(
        "mentions", F.length("quote") <= QUOTE_LENGTH, F.abs("sentiment"), "quote"
    )
    topic_stats = F.struct("mentions", "topic", "quote")
    top_topics = (
        with_topic(non_neutral_df, topic_model, non_neutral_df.columns)
        .groupBy("sku", (F.col("sentiment") > 0).alias("is_praise"), "topic")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.max(quote_sort_key)["quote"].alias("quote"),
        )
        .groupBy("sku")
        .agg(
            F.max(F.when(F.col("is_praise"), topic_stats)).alias("praise"),
            F.max(F.when(~F.col("is_praise"), topic_stats)).alias("criticism"),
        )
    )
    rating_text = F.concat(
        F.lit(" averaging "), F.col("avg_rating").cast("string"), F.lit(" of 5 stars")
    )
    overview = F.concat_ws(
        "", F.col("reviews").cast("string"), F.lit(" reviews"), rating_text, F.lit(".")
    )
    topic_summaries = _format_topic_summary(
        "Most praised for", F.col("praise")
    ), _format_topic_summary("Most criticised for", F.col("criticism"))
    return products.join(top_topics, "sku", "left").select(
        *products.columns,
        F.col("praise.topic").alias("praised_for"),
        F.col("criticism.topic").alias("criticised_for"),
        F.concat_ws(" ", overview, *topic_summaries).alias("summary"),
    )


def review_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concatenated review texts of each product with at least eight reviews."""
    return digest(Models.open(spark, data_dir).reviews)


def review_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short summary for each product with at least eight reviews."""
    reviews = Models.open(spark, data_dir).reviews
    return summarise_reviews(
        reviews,
        *run_concurrently(
            spark, lambda: train_sentiment(reviews), lambda: train_topic_model(reviews)
        ),
    )

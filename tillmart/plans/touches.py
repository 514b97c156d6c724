"""Marketing fact tables: ad performance, customer touchpoints and order attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.frames import union_all
from tillmart.functions.keys import UNKNOWN_KEY, hash_key
from tillmart.functions.money import line_amount, line_net, rounded_ratio
from tillmart.functions.times import date_key, to_local_date, minutes_between
from tillmart.operators.lookups import lookup_join
from tillmart.operators.time_joins import History, lookback_join
from tillmart.plans.dimensions import paid_channel, with_customer_version
from tillmart.plans.identity import EMAIL, identifier, resolve_customers
from tillmart.sources.seeds import UNATTRIBUTED
from tillmart.storage.scratch import materialize

# Web event types that count as marketing touchpoints.
TOUCH_TYPES = ("ad_click", "email_open", "page_view")

ATTRIBUTION_WINDOW = timedelta(days=7)


def with_channel(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Add the channel key, which is null for channels missing from the dimension."""
    return df.join(
        F.broadcast(channels.select("channel_code", "channel_sk")),
        "channel_code",
        "left",
    )


def _with_campaign(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    known_campaigns_df = campaigns.where(F.col("campaign_sk") != UNKNOWN_KEY).select(
        "campaign_id", "campaign_sk"
    )
    return lookup_join(df, known_campaigns_df, ["campaign_id"]).fillna(
        {"campaign_sk": UNKNOWN_KEY}
    )


def ad_performance_fact(
    ad_performance: DataFrame, campaigns: DataFrame, channels: DataFrame
) -> DataFrame:
    """Build the ad performance fact, one row per ad and day. Measures are additive; reports compute the ratios."""
    ads_df = ad_performance.withColumn("channel_code", paid_channel(F.col("platform")))
    return with_channel(_with_campaign(ads_df, campaigns), channels).select(
        hash_key("ad_date", "ad_id").alias("ad_performance_key"),
        date_key("ad_date").alias("date_key"),
        "ad_date",
        "campaign_sk",
        "campaign_id",
        "ad_id",
        "ad_name",
        "platform",
        "channel_sk",
        "channel_code",
        "spend",
        "impressions",
        "clicks",
        "conversions",
    )


def identified_touches(web_events: DataFrame) -> DataFrame:
    """Return the touchpoints that have both a channel and a customer email identifier."""
    touchpoints_df = web_events.where(F.col("event_type").isin(*TOUCH_TYPES)).dropna(
        subset=["customer_email", "channel"]
    )
    return touchpoints_df.select(
        F.col("event_id").alias("touchpoint_id"),
        F.col("event_ts").alias("touched_at"),
        *identifier(EMAIL, "customer_email"),
        F.col("utm_campaign").alias("campaign_id"),
        F.col("channel").alias("channel_code"),
        "event_type",
        "utm_source",
        "utm_medium",
    )


def touchpoint_fact(
    touchpoints: DataFrame,
    customers: History,
    campaigns: DataFrame,
    channels: DataFrame,
) -> DataFrame:
    """Build the touchpoint fact with campaign, channel and point-in-time customer keys.

    ``_email`` is retained so rows can be rekeyed if the email later resolves to a different customer.
    """
    with_email_df = touchpoints.withColumn("_email", F.col("identifier_value"))
    joined_df = _with_campaign(
        with_customer_version(with_email_df, customers, F.col("touched_at")), campaigns
    )
    return with_channel(joined_df, channels).select(
        "touchpoint_id",
        date_key(to_local_date("touched_at")).alias("date_key"),
        "touched_at",
        "customer_id",
        "customer_sk",
        "campaign_sk",
        "campaign_id",
        "channel_sk",
        "channel_code",
        "event_type",
        "utm_source",
        "utm_medium",
        "_email",
        to_local_date("touched_at").alias("touch_date"),
    )


def paying_orders(online_lines: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the customer, order time and net amount of each online order with a positive net amount."""
    return (
        resolve_customers(online_lines, identities)
        .groupBy(F.col("transaction_id").alias("order_id"))
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("sold_at").alias("ordered_at"),
            F.sum(line_net()).alias("order_net"),
        )
        .where(F.col("order_net") > 0)
        .withColumn("order_net", line_amount(F.col("order_net")))
    )


def touches_before_orders(
    orders: DataFrame, touchpoints: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Join orders to their customer's touchpoints in the lookback window. A touchpoint may match several orders."""
    candidates_df = touchpoints.select(
        "customer_id",
        "touchpoint_id",
        "touched_at",
        F.col("channel_code").alias("channel"),
        "campaign_id",
    )
    minutes_before_order = minutes_between(F.col("touched_at"), F.col("ordered_at"))
    return lookback_join(
        orders, candidates_df, "customer_id", "ordered_at", "touched_at", window
    ).select(
        *orders.columns,
        *candidates_df.drop("customer_id").columns,
        rounded_ratio(minutes_before_order, F.lit(60), 6, precision=12).alias(
            "hours_before_order"
        ),
    )


def order_touches(
    orders: DataFrame, touchpoints: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return the matches from :func:`touches_before_orders`, plus one unattributed row per unmatched order.

    ``orders`` is read twice, so it should be materialized.
    """
    matched_df = materialize(touches_before_orders(orders, touchpoints, window))
    unmatched_df = orders.join(
        matched_df.select("order_id").distinct(), "order_id", "left_anti"
    )
    return union_all(
        [matched_df, unmatched_df.withColumn("channel", F.lit(UNATTRIBUTED))]
    )

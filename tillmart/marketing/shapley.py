"""Shapley value attribution of the customer journey conversion rate to marketing channels.

A coalition's value is the conversion rate of the journeys that used only its channels. Channel sets are encoded as
bitmasks, so all journeys aggregate to at most 64 rows before the Shapley values are computed on the driver.
"""

from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import literal_frame
from tillmart.marketing.journeys import load_journey_steps
from tillmart.plans.models import Models

# The last player is a catch-all for unlisted channels.
PLAYERS = ("paid_search", "paid_social", "email", "organic", "direct", "other")


def _player_bit(channel: Column) -> Column:
    named_bits = [
        F.when(channel == player, 1 << index)
        for index, player in enumerate(PLAYERS[:-1])
    ]
    return F.coalesce(*named_bits, F.lit(1 << len(named_bits)))


def shapley_values(steps: DataFrame) -> DataFrame:
    """Return the journey count, conversion count and Shapley value for each channel in ``PLAYERS``."""
    num_players = len(PLAYERS)
    coalition_counts = (
        steps.groupBy("converted", "journey")
        .agg(F.bit_or(_player_bit(F.col("channel"))).alias("players"))
        .groupBy("players")
        .agg(
            F.count("*").alias("journeys"), F.count_if("converted").alias("conversions")
        )
        .collect()
    )

    def compute_coalition_value(coalition: int) -> float:
        subsets = [row for row in coalition_counts if row.players & ~coalition == 0]
        return (
            sum(row.conversions for row in subsets)
            / sum(row.journeys for row in subsets)
            if subsets
            else 0.0
        )

    coalition_values = [
        compute_coalition_value(coalition) for coalition in range(1 << num_players)
    ]

    def build_player_row(player: str, bit: int) -> tuple:
        player_counts = [row for row in coalition_counts if row.players & bit]
        shapley_value = sum(
            (coalition_values[mask | bit] - coalition_values[mask])
            / (num_players * comb(num_players - 1, mask.bit_count()))
            for mask in range(1 << num_players)
            if not mask & bit
        )
        return (
            player,
            sum(row.journeys for row in player_counts),
            sum(row.conversions for row in player_counts),
            shapley_value,
        )

    rows = [
        build_player_row(player, 1 << index) for index, player in enumerate(PLAYERS)
    ]
    schema = "channel string, journeys bigint, conversions bigint, shapley_value double"
    return literal_frame(steps.sparkSession, rows, schema)


def attribution_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each marketing channel's Shapley contribution to the overall conversion rate."""
    return shapley_values(load_journey_steps(Models.open(spark, data_dir)))

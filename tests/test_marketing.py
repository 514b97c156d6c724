"""Test attribution models against reference implementations, and audience boundary conditions."""

from collections import Counter
from itertools import pairwise, permutations
from random import Random

import pytest

from tests.builders import order, make_raw_tables, make_touchpoint
from tests.support import rows_of
from tillmart.frames import literal_frame
from tillmart.marketing.journeys import load_journey_steps
from tillmart.marketing.markov import removal_effects
from tillmart.marketing.shapley import PLAYERS, shapley_values
from tillmart.plans.models import Models


@pytest.fixture(scope="module")
def small_shop(spark):
    raw = make_raw_tables(
        spark,
        ecom_order_lines=[
            order("O1", "09-10 12:00"),
            order("O2", customer_email=None),
            order("O3", unit_price=0),
        ],
        web_event_docs=[
            make_touchpoint("E1", "09-03 11:59:59", "direct"),
            make_touchpoint("E2", "09-06 12:00", "email"),
            make_touchpoint("E4", "09-08 12:00", "email"),
            make_touchpoint("E3", "09-08 12:00", "paid_search"),
            make_touchpoint("E5", "09-10 12:00", "email"),
            make_touchpoint("E6", "09-09 12:00", None),
            make_touchpoint(
                "E7", "09-09 12:00", "affiliate", customer_email="bo@example.test"
            ),
        ],
    )
    return Models(raw)


SMALL_JOURNEYS = [
    (True, ["email", "paid_search", "email"]),
    (False, ["direct", "email"]),
    (False, ["affiliate"]),
]


def conversion_probability(journeys, removed_channel=None) -> float:
    transition_counts = Counter(
        transition
        for converted, channels in journeys
        for transition in pairwise([None, *channels, converted])
    )
    outgoing_counts = Counter(source for source, _ in transition_counts.elements())
    probabilities = Counter({True: 1.0})
    for _ in range(2000):
        next_probabilities = Counter({True: 1.0})
        for (source, target), count in transition_counts.items():
            if removed_channel is None or target != removed_channel:
                next_probabilities[source] += (
                    count / outgoing_counts[source] * probabilities[target]
                )
        probabilities = next_probabilities
    return probabilities[None]


def expected_removal_effects(journeys) -> dict[str, float]:
    channels = {channel for _, path in journeys for channel in path}
    return {
        channel: 1
        - conversion_probability(journeys, channel) / conversion_probability(journeys)
        for channel in channels
    }


def test_removal_effects_match_reference_implementation(small_shop):
    actual = removal_effects(load_journey_steps(small_shop)).collect()
    assert {row.channel: row.removal_effect for row in actual} == pytest.approx(
        expected_removal_effects(SMALL_JOURNEYS)
    )
    assert sum(row.attributed_revenue for row in actual) == pytest.approx(100)


def test_removal_effects_with_hundreds_of_channels_and_tied_timestamps(
    spark, many_tasks
):
    rng = Random(0)
    common_channels = [f"common{i}" for i in range(7)]
    journeys = [
        (rng.random() < 0.4, rng.choices(common_channels, k=rng.randint(1, 4)))
        for _ in range(300)
    ]
    for rare_channel in (f"rare{i}" for i in range(220)):
        journeys.append(
            (
                rng.random() < 0.3,
                [
                    rng.choice(common_channels),
                    rare_channel,
                    rng.choice([*common_channels, rare_channel]),
                ],
            )
        )
    journeys += [
        (True, ["rare1", "rare2", "", "rare1"]),
        (False, rng.choices(common_channels, k=500)),
    ]
    rows = [
        (converted, f"J{i}", f"{step:04}", channel, 1)
        for i, (converted, path) in enumerate(journeys)
        for step, channel in enumerate(path)
    ]
    schema = "converted boolean, journey string, touchpoint_id string, channel string, order_net int"
    steps_df = literal_frame(spark, rows, schema)
    actual = dict(
        rows_of(
            removal_effects(steps_df.selectExpr("*", "0 AS touched_at")),
            "channel",
            "removal_effect",
        )
    )
    assert len(actual) == 228
    for channel in ("common0", "rare0", "rare1", "rare2", "rare7", ""):
        expected = 1 - conversion_probability(
            journeys, channel
        ) / conversion_probability(journeys)
        assert actual[channel] == pytest.approx(expected)


def expected_shapley(journeys) -> dict[str, float]:
    journey_counts = Counter(
        (converted, frozenset(c if c in PLAYERS else "other" for c in path))
        for converted, path in journeys
    )

    def compute_conversion_rate(coalition) -> float:
        subset_counts = [
            (converted, count)
            for (converted, players), count in journey_counts.items()
            if players <= set(coalition)
        ]
        return (
            sum(converted * count for converted, count in subset_counts)
            / sum(count for _, count in subset_counts)
            if subset_counts
            else 0.0
        )

    values = Counter()
    orderings = list(permutations(PLAYERS))
    for ordering in orderings:
        for i, player in enumerate(ordering):
            values[player] += (
                compute_conversion_rate(ordering[: i + 1])
                - compute_conversion_rate(ordering[:i])
            ) / len(orderings)
    return dict(values)


def test_no_credit_is_attributed_without_conversions(small_shop):
    unconverted_df = load_journey_steps(small_shop).where("NOT converted")
    assert removal_effects(unconverted_df).isEmpty()
    assert rows_of(shapley_values(unconverted_df), "shapley_value") == [(0.0,)] * 6

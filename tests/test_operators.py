"""Compare distributed operators with brute-force results on random data where one key has about half the rows."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import at
from tests.support import rows_of
from tillmart.frames import literal_frame
from tillmart.operators import ranking
from tillmart.operators.cooccurrence import top_pairs
from tillmart.operators.dedupe import latest_per_key
from tillmart.operators.graph import connected_components
from tillmart.operators.history import versions_from_changes
from tillmart.operators.lists import collect_ordered_lists, collect_ordered_pages
from tillmart.operators.neighbours import with_lag_and_lead
from tillmart.operators.sessions import sessionize
from tillmart.operators.time_joins import (
    SHORT_HISTORY_THRESHOLD,
    History,
    as_of_join,
    lookback_join,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

EVENT_SCHEMA = "id int, key string, time timestamp_ntz, value int"
BEGINNING = datetime(1900, 1, 1)
END = datetime(9999, 12, 31)


def random_events(seed: int, size: int = 400, minutes: int = 600) -> list[tuple]:
    """Generate events with some null keys and values, at 10-minute granularity so ties and exact gaps are common."""
    rng = random.Random(seed)
    keys = ["hot"] * 4 + ["a", "b", "c", None]
    values = [None, 1, 2, 3]
    times = [
        at("09-01") + timedelta(minutes=rng.randrange(0, minutes, 10))
        for _ in range(size)
    ]
    return [
        (event_id, rng.choice(keys), time, rng.choice(values))
        for event_id, time in enumerate(times)
    ]


@pytest.fixture
def events(spark):
    return literal_frame(spark, random_events(1), EVENT_SCHEMA)


def test_latest_per_key_treats_null_as_oldest(spark):
    df = literal_frame(
        spark,
        [("a", None, 9), ("a", 1, 1), ("a", 1, 2), (None, None, 1)],
        "key string, x int, y int",
    )
    assert rows_of(latest_per_key(df, ["key"], ["x", "y"])) == [
        (None, None, 1),
        ("a", 1, 2),
    ]


def test_global_row_number_matches_window_function(events):
    order_by = [F.desc_nulls_last("value"), "id"]
    expected_df = events.withColumn(
        "n", F.row_number().over(Window.orderBy(*order_by))
    ).withColumn("of", F.lit(400))
    assert rows_of(
        ranking.with_global_row_number(events, order_by, "n", "of")
    ) == rows_of(expected_df)
    assert ranking.with_global_row_number(events.limit(0), order_by, "n").isEmpty()


def test_running_total_and_rank_match_window_functions(events):
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = events.withColumn(
        "total", F.coalesce(F.sum("value").over(window), F.lit(0))
    )
    assert rows_of(
        ranking.with_exclusive_running_total(events, ["key"], ["id"], "value", "total")
    ) == rows_of(expected_df)

    expected_df = events.withColumn(
        "rank",
        F.rank().over(Window.partitionBy("key").orderBy(F.desc_nulls_last("value"))),
    )
    assert rows_of(ranking.with_rank(events, ["key"], "value", "rank")) == rows_of(
        expected_df
    )


def test_tile_matches_ntile_for_small_partitions(spark):
    df = spark.range(1, 23).select(
        F.col("id").alias("size"), F.explode(F.sequence(F.lit(1), "id")).alias("place")
    )
    ntile = F.ntile(5).over(Window.partitionBy("size").orderBy("place"))
    assert all(
        actual == expected
        for actual, expected in df.select(
            ranking.tile(df.place, df.size, 5), ntile
        ).collect()
    )


def test_lag_and_lead_match_window_functions(events):
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = events.select(
        "*", F.lag("id").over(window), F.lead("id").over(window)
    )
    assert rows_of(
        with_lag_and_lead(events, ["key"], "time", F.col("id"), ties=["id"])
    ) == rows_of(expected_df)


def test_versions_are_created_only_when_tracked_values_change(spark):
    states = [
        ("01-01", None),
        ("01-02", ""),
        ("01-03", "x"),
        ("01-03 00:10", "x"),
        ("01-03 00:20", "X"),
        ("01-04", None),
    ]
    changes_df = literal_frame(
        spark,
        [("k", at(time), state) for time, state in states],
        "k string, t timestamp_ntz, s string",
    )
    assert rows_of(
        versions_from_changes(changes_df, "k", "t", ["s"]),
        "valid_from",
        "valid_to",
        "s",
        "is_current",
    ) == [
        (BEGINNING, at("01-03"), None, False),
        (at("01-03"), at("01-03 00:20"), "x", False),
        (at("01-03 00:20"), at("01-04"), "X", False),
        (at("01-04"), END, None, True),
    ]


@pytest.mark.parametrize("hot_versions", [3, 3 * SHORT_HISTORY_THRESHOLD])
def test_point_in_time_join_finds_the_valid_version(spark, hot_versions):
    change_minutes = sorted(random.Random(2).sample(range(100, 500), hot_versions))
    boundaries = [
        BEGINNING,
        *(at("09-01") + timedelta(minutes=minute) for minute in change_minutes),
        END,
    ]
    versions = [
        ("hot", start, end, version)
        for version, (start, end) in enumerate(pairwise(boundaries))
    ]
    versions += [
        ("a", BEGINNING, at("09-01 02:00"), -1),
        ("a", at("09-01 05:00"), None, -2),
    ]
    rows = [
        *random_events(3),
        (-1, "hot", None, 0),
        (-2, "hot", END, 0),
        (-3, "hot", BEGINNING, 0),
    ]

    def find_version(key, time):
        return next(
            (
                n
                for k, start, end, n in versions
                if k == key and time and start <= time < (end or END)
            ),
            None,
        )

    history_df = literal_frame(
        spark,
        versions,
        "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, version int",
    )
    joined_df = History(history_df, ["key"]).look_up(
        literal_frame(spark, rows, EVENT_SCHEMA), F.col("time")
    )
    assert rows_of(joined_df, "id", "version") == sorted(
        (event_id, find_version(key, time)) for event_id, key, time, _ in rows
    )


def test_as_of_join_finds_the_latest_strictly_earlier_event(spark):
    left_rows = [*random_events(4, 80, 3000), (-1, "hot", None, 0)]
    right_rows = random_events(5, 400, 3000)

    def find_prior_id(key, time):
        earlier = [
            (t, right_id)
            for right_id, k, t, _ in right_rows
            if key and time and k == key and t < time
        ]
        return max(earlier)[1] if earlier else None

    right_df = literal_frame(spark, right_rows, EVENT_SCHEMA).select(
        "key", F.col("id").alias("other"), F.col("time").alias("then")
    )
    joined_df = as_of_join(
        literal_frame(spark, left_rows, EVENT_SCHEMA),
        right_df,
        ["key"],
        "time",
        "then",
        ["other"],
    )
    assert rows_of(joined_df, "id", "other") == sorted(
        (left_id, find_prior_id(key, time)) for left_id, key, time, _ in left_rows
    )


def test_lookback_join_includes_the_start_but_not_the_end(spark):
    left_rows = random_events(6, 40)
    right_rows = random_events(7)
    lookback = timedelta(minutes=50)
    right_df = literal_frame(spark, right_rows, EVENT_SCHEMA).select(
        "key", F.col("id").alias("other"), F.col("time").alias("then")
    )
    joined_df = lookback_join(
        literal_frame(spark, left_rows, EVENT_SCHEMA),
        right_df,
        "key",
        "time",
        "then",
        lookback,
    )
    assert rows_of(joined_df, "id", "other") == [
        (left_id, right_id)
        for left_id, left_key, left_time, _ in left_rows
        for right_id, right_key, right_time, _ in right_rows
        if left_key
        and left_key == right_key
        and left_time - lookback <= right_time < left_time
    ]


def test_sessionize_matches_sequential_implementation(spark):
    rows = [row for row in random_events(8, 400, 3000) if row[1]]
    gap = timedelta(minutes=30)
    sessions = []
    for row in sorted(rows, key=lambda row: (row[1], row[2], row[0])):
        if (
            not sessions
            or sessions[-1][-1][1] != row[1]
            or row[2] - sessions[-1][-1][2] > gap
        ):
            sessions.append([])
        sessions[-1].append(row)
    expected, session_counts = [], Counter()
    for session in sessions:
        _, key, start, _ = session[0]
        session_counts[key] += 1
        entry_value = next((value for *_, value in session if value is not None), None)
        expected += [
            (row[0], session_counts[key], event_no, start, entry_value)
            for event_no, row in enumerate(session, 1)
        ]
    actual_df = sessionize(
        literal_frame(spark, rows, EVENT_SCHEMA), "key", "time", "id", gap, "value"
    )
    assert rows_of(
        actual_df, "id", "session_no", "event_no", "session_start", "entry_value"
    ) == sorted(expected)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = list(pairwise(range(300)))
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    degenerate_edges = [(2000, 2001), (2001, 2000), (3000, 3000), (4000, None)]
    components_df = connected_components(
        literal_frame(spark, chain + star + degenerate_edges, "x int, y int")
    )
    members = rows_of(
        components_df.groupBy("component").agg(
            F.sort_array(F.collect_list("node")).alias("nodes")
        ),
        "nodes",
    )
    assert members == [
        (tuple(range(300)),),
        (tuple(range(1000, 1200)),),
        ((2000, 2001),),
    ]
    assert connected_components(literal_frame(spark, [], "x int, y int")).isEmpty()


def make_baskets(shape: str) -> list[list[int]]:
    rng = random.Random(9)
    return {
        "long tail": [
            [int(rng.paretovariate(0.6)) % 500 for _ in range(5)] for _ in range(400)
        ]
        + [list(range(300))],
        "flat": [rng.sample(range(100), 4) for _ in range(200)],
        "popular items sold alone": [[item] for item in range(40) for _ in range(5)]
        + [[90, 91]] * 3
        + [[90, 1]],
        "no pairs": [[1], [2, 2]],
    }[shape]


@pytest.mark.parametrize(
    "shape", ["long tail", "flat", "popular items sold alone", "no pairs"]
)
def test_top_pairs_matches_brute_force_counts(spark, shape):
    baskets = make_baskets(shape)
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    expected_pairs = sorted(counts, key=lambda pair: (-counts[pair], pair))[:10]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] + [(None, 1), (0, None)]
    actual_df = top_pairs(
        literal_frame(spark, rows, "basket int, item int"), "basket", "item", 10
    )
    assert rows_of(actual_df) == sorted(
        (*pair, counts[pair]) for pair in expected_pairs
    )


def test_collected_lists_preserve_order_across_pages(events):
    list_columns = {"values": F.col("value")}
    actual = {
        row.key: (row.rows, row["values"])
        for row in collect_ordered_lists(
            events, "key", [F.desc("id")], list_columns
        ).collect()
    }
    for key in ("hot", "a", None):
        values = [value for _, k, _, value in reversed(random_events(1)) if k == key]
        assert actual[key] == (
            len(values),
            [value for value in values if value is not None],
        )
    assert (
        collect_ordered_pages(events, "key", ["id"], list_columns, page_size=16)
        .agg(F.max("rows"))
        .first()[0]
        == 16
    )

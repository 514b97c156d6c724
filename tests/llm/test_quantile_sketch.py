"""Tests for quantile sketch accuracy and lossless merging."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import rows_of
from tillmart.frames import literal_frame
from tillmart.llm.quantile_sketch import (
    RELATIVE_ACCURACY,
    merge,
    estimate_quantiles,
    build_sketch,
)

QUANTILES = {"least": 0.0, "lower": 0.25, "median": 0.5, "upper": 0.75, "greatest": 1.0}
VALUES = {
    None: [0.0] * 30 + [-2.5] * 10 + [1e-9, 1e9],
    "single": [7.0],
    "wide": np.random.default_rng(0).lognormal(0, 2, 20_000).tolist(),
}


@pytest.fixture
def rows(spark):
    records = [
        (key, value) for key, values in VALUES.items() for value in [*values, None]
    ]
    return literal_frame(
        spark, [*records, ("only nulls", None)], "key string, x double"
    )


def test_quantiles_are_within_relative_accuracy(rows):
    sketches = build_sketch(rows, ["key"], F.col("x"))
    stats_by_key = {
        key: stats
        for key, *stats in rows_of(estimate_quantiles(sketches, ["key"], **QUANTILES))
    }
    assert stats_by_key.keys() == VALUES.keys() and sketches.count() < 1500
    for key, (count, *estimates) in stats_by_key.items():
        exact = np.quantile(
            VALUES[key], list(QUANTILES.values()), method="inverted_cdf"
        )
        assert count == len(VALUES[key]) and estimates == pytest.approx(
            exact, rel=RELATIVE_ACCURACY
        )


def test_merged_sketches_match_single_sketch_of_all_rows(rows, many_tasks):
    partial_sketches = build_sketch(
        rows.repartition(5).withColumn("part", F.spark_partition_id()),
        ["key", "part"],
        F.col("x"),
    )
    assert rows_of(merge(partial_sketches, ["key"])) == rows_of(
        build_sketch(rows.coalesce(1), ["key"], F.col("x"))
    )


def test_empty_input_returns_no_quantiles(rows):
    assert (
        rows_of(
            estimate_quantiles(
                build_sketch(rows.limit(0), ["key"], F.col("x")), ["key"], median=0.5
            )
        )
        == []
    )

"""Tests that raking satisfies all marginal targets and that sampling follows the calibrated probabilities."""

from dataclasses import replace
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import make_documents, random_text
from tests.support import rows_of
from tillmart.frames import literal_frame
from tillmart.llm.mixing import MixtureConfig, mix_documents, plan_mixture
from tillmart.llm.raking import (
    allocate_capped_targets,
    rake,
    with_capped_targets,
    with_raked_rate,
)


def test_raking_matches_margins_and_preserves_odds_ratio():
    supply = np.array([400.0, 100, 200, 300])
    rows = np.array([0, 0, 1, 1])
    columns = np.array([0, 1, 0, 1])
    sampled = supply * rake(
        supply, [(rows, np.array([50.0, 150])), (columns, np.array([100.0, 100]))]
    )
    assert np.bincount(rows, sampled) == pytest.approx([50, 150])
    assert np.bincount(columns, sampled) == pytest.approx([100, 100])
    assert sampled[0] * sampled[3] / (sampled[1] * sampled[2]) == pytest.approx(6)


def test_capped_targets_redistribute_shortfall():
    allocations = allocate_capped_targets(
        np.array([2.0, 1, 1, 0]), np.array([10.0, 100, 30, 500]), 100
    )
    assert allocations.tolist() == [10, 60, 30, 0]


def test_logs_conflicting_targets(caplog):
    group_ids = np.array([0, 1])
    rates = rake(
        np.array([100.0, 100]),
        [(group_ids, np.array([90.0, 10])), (group_ids, np.array([10.0, 90]))],
    )
    assert rates == pytest.approx([0.1, 0.9]) and "cannot all be met" in caplog.text


@pytest.mark.parametrize(
    ("total", "expected"), [(0, [0, 0, 0]), (100, [10, 60, 30]), (900, [10, 100, 30])]
)
def test_spark_capped_targets_redistribute_shortfall(spark, total, expected):
    df = literal_frame(
        spark,
        [(0, 2.0, 10), (1, 1.0, 100), (2, 1.0, 30)],
        "id int, weight double, supply bigint",
    )
    assert [
        row.target for row in sorted(with_capped_targets(df, total).collect())
    ] == pytest.approx(expected)


def test_spark_raking_matches_numpy_for_saturated_cells(spark):
    rows = [(0, 0, 400.0), (0, 1, 5.0), (1, 0, 20.0), (1, 1, 30.0)]
    a, b, supply = map(np.array, zip(*rows, strict=True))
    targets = {"a": [55.0, 45.0], "b": [66.0, 34.0]}
    margins = {
        name: literal_frame(
            spark, enumerate(targets[name]), f"{name} int, target double"
        )
        for name in targets
    }
    raked_df = with_raked_rate(
        literal_frame(spark, rows, "a int, b int, supply double"), margins, sweeps=2
    )
    expected = rake(
        supply, [(a, np.array(targets["a"])), (b, np.array(targets["b"]))], sweeps=2
    )
    assert [row.rate for row in raked_df.orderBy("a", "b").collect()] == pytest.approx(
        expected
    ) and max(expected) == 1


def test_distributed_fallback_matches_in_memory_sample(spark):
    rng = Random(2)
    sources = ["web", "books", "spam", None]
    rows = [
        (n, random_text(rng, 30), rng.choice(["en", None]), rng.choice(sources))
        for n in range(2000)
    ]
    documents = make_documents(spark, [*rows, (2000, None, "xx", "web")])
    base_config = MixtureConfig(
        0.2, {"source": {"web": 2, "books": 1, "absent": 1, None: 1}}, topics=2
    )
    plans = (
        plan_mixture(documents, config)
        for config in (base_config, replace(base_config, memory_cells=3))
    )
    in_memory, distributed = (plan.orderBy("doc_id").toPandas() for plan in plans)
    assert distributed.probability.tolist() == pytest.approx(
        in_memory.probability.tolist()
    )
    assert distributed.kept.tolist() == in_memory.kept.tolist() and in_memory.kept.any()


def test_sample_meets_source_language_and_topic_targets(spark, many_tasks):
    rng, rows = Random(0), []
    for doc_id in range(6000):
        source = rng.choices(["web", "books", "spam"], [6, 3, 1])[0]
        lang = rng.choices(["en", "de"], [3, 1] if source == "web" else [1, 1])[0]
        rows.append((doc_id, random_text(rng, rng.randint(20, 40)), lang, source))
    targets = {
        "source": {"web": 1, "books": 1},
        "lang": {"en": 7, "de": 3},
        "topic": {"topic0": 0.4, "topic1": 0.6},
    }
    plan = plan_mixture(
        make_documents(spark, rows), MixtureConfig(0.3, targets, topics=2)
    ).toPandas()
    token_budget = 0.3 * plan.n_tokens.sum()
    for margin, weights in targets.items():
        for value, weight in weights.items():
            stratum = plan[plan[margin] == value]
            target_share = weight / sum(weights.values())
            assert (
                stratum.n_tokens @ stratum.probability / token_budget
                == pytest.approx(target_share, abs=1e-6)
            )
            assert stratum.n_tokens[stratum.kept].sum() / token_budget == pytest.approx(
                target_share, abs=0.04
            )
    assert not plan[plan.source == "spam"].kept.any()


def test_sampling_handles_edge_cases_and_is_deterministic(spark):
    rng = Random(1)
    rows = [
        (n, random_text(rng, 30), rng.choice(["en", None]), rng.choice(["web", None]))
        for n in range(200)
    ]
    rows += [
        rows[0],
        (200, None, "xx", "web"),
        (201, "", "xx", "web"),
        (None, "a b", "en", "web"),
    ]
    documents = make_documents(spark, [*rows, (202, "a " * 100_000, "en", "web")])
    plan = rows_of(plan_mixture(documents), "doc_id", "n_tokens", "kept")
    assert (
        len(plan) == 205
        and plan[1] == plan[2]
        and plan[-3:-1] == [(200, 0, False), (201, 0, False)]
    )
    assert plan[-1][1] == 100_000
    sampled_df = mix_documents(documents.repartition(3))
    assert sampled_df.columns == documents.columns
    assert rows_of(sampled_df, "doc_id") == [
        (doc_id,) for doc_id, _, is_sampled in plan if is_sampled
    ]


def test_uses_precomputed_token_counts_and_topics(spark):
    config = MixtureConfig(token_column="n_chars", topic_column="topic")
    plan = plan_mixture(make_documents(spark, [(1, "abcd"), (2, None)]), config)
    assert rows_of(plan, "topic", "n_tokens", "probability") == [
        ("extra", 0, 0.5),
        ("extra", 4, 0.5),
    ]


def test_empty_input_returns_empty_plan(spark):
    assert rows_of(plan_mixture(make_documents(spark, []))) == []

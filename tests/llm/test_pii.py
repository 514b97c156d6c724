"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import make_documents, random_text
from tests.support import rows_of
from tillmart.frames import literal_frame
from tillmart.llm.boosting import (
    fit_trees,
    predict_log_odds,
    log_odds_column,
    logistic,
    fit_platt_scaling,
    find_precision_threshold,
)
from tillmart.llm.pii import detect_pii, fit_span_model, redact_pii
from tillmart.llm.pii_examples import generate_synthetic_examples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def passes_validation(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if passes_validation(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def detect_spans(spark, model, texts):
    spans_by_id = dict(
        detect_pii(make_documents(spark, enumerate(texts)), model).collect()
    )
    return [spans_by_id[doc_id] for doc_id in range(len(texts))]


def test_trees_learn_feature_interaction_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(0).random((1500, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = fit_trees(features[:1000], labels[:1000])
    scores = predict_log_odds(trees, features[1000:])
    assert ((scores > 0) == labels[1000:]).mean() > 0.95
    features_df = literal_frame(
        spark, enumerate(features[1000:].tolist()), "id int, f array<double>"
    )
    scored_df = features_df.withColumn("f", log_odds_column(trees, features_df.f))
    assert [score for _, score in rows_of(scored_df)] == pytest.approx(scores)


def test_calibration_recovers_true_odds_and_meets_target_precision():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 4, 20_000)
    true_probs = logistic(0.5 * scores - 1)
    labels = rng.random(len(scores)) < true_probs
    assert fit_platt_scaling(scores, labels) == pytest.approx((0.5, -1), abs=0.06)
    assert labels[
        true_probs > find_precision_threshold(true_probs, labels, 0.9)
    ].mean() == pytest.approx(0.9, abs=0.002)


def test_rule_based_spans_match_reference_patterns(spark, model):
    rng = Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "(",
        "é😀",
        "\n",
        "0",
        "00255",
        "256",
        "1.2.3",
    ]
    fragments += ["+1 (234) 555-0100", "4111 1111 1111 1111", "000000"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)),
    ]
    rule_based_spans = [
        [span[:3] for span in spans if span.certain]
        for spans in detect_spans(spark, model, texts)
    ]
    assert rule_based_spans == [reference_spans(text) for text in texts]


def test_model_is_accurate_on_unseen_examples(spark, model):
    examples = generate_synthetic_examples(spark, 1000, seed=1).collect()
    detected = detect_spans(spark, model, [example.text for example in examples])
    predicted = {
        (i, *span[:3])
        for i, spans in enumerate(detected)
        for span in spans
        if not span.certain
    }
    annotated = {
        (i, *span) for i, example in enumerate(examples) for span in example.spans
    }
    assert len(predicted & annotated) >= 0.95 * max(len(predicted), len(annotated))


def test_redaction_uses_context_and_preserves_other_text(spark, model):
    key = "3f9a0c71be5d48e2a6c013f7d92b85e4c0a1d6f3"
    redactions = {
        f'é😀 token = "{key}" ends': 'é😀 token = "[SECRET]" ends',
        "please call 2125550147 today": "please call [PHONE] today",
        "born on 1984-03-17, mail jo@example.com.": "born on [BIRTHDATE], mail [EMAIL].",
        "x +1 234 555 10.0.0.1 y": "x [PHONE] y",
    }
    clean = [
        f"see commit {key}",
        "order 2125550147 shipped",
        "released 1984-03-17",
        "CC BY 4.0",
        "",
    ]
    clean.append(random_text(Random(0), 500))
    rows = list(enumerate([*redactions, *clean, None]))
    documents = make_documents(spark, [*rows, rows[-1]])
    redacted_df = redact_pii(documents, model)
    assert redacted_df.dtypes == documents.dtypes
    expected = [
        (text, len(text) if text else None)
        for text in [*redactions.values(), *clean, None, None]
    ]
    assert [
        row[1:] for row in rows_of(redacted_df, "doc_id", "text", "n_chars")
    ] == expected


def test_long_texts_avoid_stack_overflow_and_quadratic_runtime(spark, model):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "x@" + "a." * 100_000 + "b",
        "é a@b.cd " * 20_000,
    ]
    detected = detect_spans(spark, model, texts)
    assert [sum(span.certain for span in spans) for spans in detected] == [
        0,
        0,
        0,
        1,
        20_000,
    ]
    assert detected[-1][-1][:3] == ("email", len(texts[-1]) - 7, len(texts[-1]) - 1)


def test_handles_empty_tables(spark):
    model = fit_span_model(generate_synthetic_examples(spark, 0))
    assert [
        span.kind
        for span in detect_spans(spark, model, ["a@b.cd password=hunter2000"])[0]
    ] == ["email"]
    assert rows_of(redact_pii(make_documents(spark, []), model)) == []

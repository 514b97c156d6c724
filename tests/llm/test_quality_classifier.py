"""Tests for the byte-level quality classifier: accuracy, full-text coverage and held-out label leakage."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents, random_text
from tests.support import rows_of
from tillmart.frames import literal_frame
from tillmart.llm.batches import utf8_bytes
from tillmart.llm.byte_network import (
    ByteNetwork,
    TrainingConfig,
    encode_chunks,
    count_chunks,
)
from tillmart.llm.quality_classifier import (
    document_quality_scores,
    fit_quality_classifier,
    filter_by_quality_score,
    score_quality,
)

SHORT_TRAINING = TrainingConfig(steps=60)
LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize("size", [4, 255, 256, 257, 496, 497, 2000])
def test_chunks_cover_every_byte_window(size):
    data = Random(size).randbytes(size)
    texts = utf8_bytes(pa.array([b"before", data, b"after"]))
    n_chunks = count_chunks(texts)[1]
    chunks = [
        bytes(codes[codes < 256].tolist())
        for codes in encode_chunks(texts, np.full(n_chunks, 1), np.arange(n_chunks)).T
    ]
    assert all(
        any(data[i : i + 4] in chunk for chunk in chunks) for i in range(size - 3)
    )
    assert all(chunk in data for chunk in chunks)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    template = ByteNetwork.untrained(TrainingConfig(filters=3, hidden_units=2), rng)
    network, perturbation = (
        ByteNetwork(*(rng.normal(0, scale, param.shape) for param in template))
        for scale in (0.3, 1e-7)
    )
    texts = utf8_bytes(pa.array([rng.bytes(256), rng.bytes(256)]))
    labels = np.array([1.0, 0.0])

    def compute_loss(weights):
        return -np.log(np.abs(1 - labels - weights.probabilities(texts))).mean()

    gradient = network.gradient(
        encode_chunks(texts, np.arange(2), np.zeros(2, int)), labels
    )
    predicted_change = sum(
        (grad * delta).sum() for grad, delta in zip(gradient, perturbation, strict=True)
    )
    assert compute_loss(
        ByteNetwork(*map(np.add, network, perturbation))
    ) - compute_loss(network) == pytest.approx(predicted_change, rel=1e-3)


def test_classifier_is_accurate_on_held_out_documents(spark, sample):
    scores = document_quality_scores(spark, sample).toPandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(
        spark.read.parquet(f"{sample}/labels.parquet").toPandas()
    )
    assert holdout[holdout.quality == 1].predicted.mean() >= 0.97
    assert holdout[holdout.quality == 0].predicted.mean() <= 0.2


def test_scores_edge_cases_and_ignores_held_out_labels(spark):
    rng = Random(0)
    labelled_rows = [
        (n, random_text(rng, 60) if n % 2 else "### $$$ " * 40) for n in range(60)
    ]
    noisy_text = random_text(rng, 200) + "### $$$ " * 50_000
    documents = make_documents(
        spark,
        [
            *labelled_rows,
            labelled_rows[1],
            (60, None),
            (61, ""),
            (62, noisy_text),
            (None, "a"),
        ],
    )
    true_labels = [(n, n % 2) for n in range(60)] + [(60, None), (None, 1)]
    flipped_labels = [
        (n, 1 - n % 2 if n and zlib.crc32(str(n).encode()) % 4 == 2 else label)
        for n, label in true_labels
    ]
    network, flipped_network = (
        fit_quality_classifier(
            documents,
            literal_frame(spark, labels, LABEL_SCHEMA),
            training=SHORT_TRAINING,
        )
        for labels in (true_labels, flipped_labels)
    )
    assert flipped_labels != true_labels and all(
        map(np.array_equal, network, flipped_network)
    )
    rows = rows_of(score_quality(documents, network), "doc_id", "score")
    scores = dict(rows)
    assert (
        len(rows) == 65
        and scores[60] == pytest.approx(scores[61])
        and scores[62] < 0.1 < 0.9 < scores[1]
    )
    filtered_df = filter_by_quality_score(documents, network)
    assert filtered_df.columns == documents.columns
    assert rows_of(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score in rows if score >= 0.7
    ]


def test_scores_default_to_one_half_without_labels(spark):
    network = fit_quality_classifier(
        make_documents(spark, []), literal_frame(spark, [], LABEL_SCHEMA)
    )
    assert rows_of(
        score_quality(make_documents(spark, [(1, "a"), (2, None)]), network)
    ) == [(1, 0.5, 0), (2, 0.5, 0)]
    assert rows_of(score_quality(make_documents(spark, []), network)) == []

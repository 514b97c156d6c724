"""PII detection and redaction using only built-in Spark functions.

High-recall regexes generate overlapping candidate spans. Candidates that pass validation, such as a card number with a
valid checksum, are always accepted. Boosted trees score the rest on format and context, which distinguish a phone
number from an order number or a key from a commit hash, and a calibrated threshold per PII kind filters them.
"""

from typing import NamedTuple
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import evaluate_once
from tillmart.llm.boosting import (
    Tree,
    fit_trees,
    predict_log_odds,
    log_odds_column,
    logistic,
    fit_platt_scaling,
    find_precision_threshold,
)
from tillmart.llm.expressions import cut, let, prefix_scan
from tillmart.llm.pii_candidates import GENERATORS, PII_KINDS, find_candidate_spans
from tillmart.llm.pii_examples import generate_synthetic_examples
from tillmart.sources.raw import RawTables


class SpanModel(NamedTuple):
    """Boosted trees, their Platt scaling parameters, and the probability a span of each kind must exceed."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]


def fit_span_model(
    examples: DataFrame, precision: float = 0.98, sample_spans: int = 50_000
) -> SpanModel:
    """Train on a deterministic sample of at most ``sample_spans`` candidates from ``text`` annotated with ``spans``.

    A candidate is positive if it exactly matches an annotated span. A quarter of the texts is held out to calibrate
    the scores and set each kind's threshold for the target precision. Without examples, the model selects no candidate.
    """
    texts = examples.where(F.col("text").isNotNull())
    candidates = texts.select(
        F.xxhash64("text").alias("lot"),
        "spans",
        F.inline(find_candidate_spans(F.col("text"))),
    )
    span_key = ("kind", "start", "end")
    annotated = F.transform(
        "spans", lambda span: F.struct(*(span[name].alias(name) for name in span_key))
    )
    is_match = F.coalesce(
        F.array_contains(annotated, F.struct(*span_key)), F.lit(False)
    )
    labelled = candidates.where(~F.col("certain")).select(
        "lot", "start", "kind", "features", is_match.alias("label")
    )
    rows = labelled.orderBy(*labelled.columns).limit(sample_spans).collect()
    text_hashes, _, kinds, features, labels = (
        np.array([row[i] for row in rows]) for i in range(len(labelled.columns))
    )

    holdout = text_hashes % 4 == 0
    trees = fit_trees(features[~holdout], labels[~holdout])
    scores, labels, kinds = (
        predict_log_odds(trees, features[holdout]),
        labels[holdout],
        kinds[holdout].astype(str),
    )
    slope, intercept = fit_platt_scaling(scores, labels)
    calibrated = logistic(slope * scores + intercept)
    thresholds = {
        kind: find_precision_threshold(
            calibrated[kinds == kind], labels[kinds == kind], precision
        )
        for kind in PII_KINDS
    }
    return SpanModel(trees, slope, intercept, thresholds)


def _running_max_end(spans: Column) -> Column:
    return prefix_scan(spans.byte_end, lambda left, right: F.greatest(left, right))


def _sort_spans(spans: Column, *keys) -> Column:
    keyed = F.transform(
        spans, lambda span: F.struct(*(key(span) for key in keys), span.alias("span"))
    )
    return F.sort_array(keyed).span


def _select_spans(candidates: Column, scores: Column, model: SpanModel) -> Column:
    def apply_threshold(span: Column, score: Column) -> Column:
        fields = (
            span[name].alias(name)
            for name in ("kind", "start", "end", "byte_start", "byte_end", "certain")
        )
        return F.when(
            span.certain | (score > thresholds[kind_index(span)]),
            F.struct(*fields, score.alias("score")),
        )

    def kind_index(span: Column) -> Column:
        return F.array_position(F.lit(list(PII_KINDS)), span.kind).cast("int") - 1

    def drop_nested_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column, max_ends: Column) -> Column:
            return span.certain | (
                span.byte_end > F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            )

        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: should_keep(span, i, max_ends)
            ),
        )

    thresholds = F.lit([model.thresholds[kind] for kind in PII_KINDS])
    accepted = F.array_compact(F.zip_with(candidates, scores, apply_threshold))
    sorted_spans = _sort_spans(
        accepted,
        lambda s: s.start,
        lambda s: -s.end,
        lambda s: ~s.certain,
        lambda s: -s.score,
    )
    return _sort_spans(
        let(sorted_spans, drop_nested_spans), lambda span: span.start, kind_index
    )


def _with_spans(documents: DataFrame, model: SpanModel, output_col: str) -> DataFrame:
    def predict_probability(features: Column) -> Column:
        calibrated = (
            model.slope * log_odds_column(model.trees, features) + model.intercept
        )
        return F.when(features.isNull(), 1.0).otherwise(1 / (1 + F.exp(-calibrated)))

    candidates = documents.withColumn(
        output_col, evaluate_once(find_candidate_spans(F.coalesce("text", F.lit(""))))
    )
    scores = F.transform(F.col(output_col).features, predict_probability)
    return candidates.withColumn(
        output_col, evaluate_once(_select_spans(F.col(output_col), scores, model))
    )


def detect_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its text, ordered by start and then by kind.

    A span has a ``kind``, code point and byte offsets, a ``score`` and a ``certain`` flag. Spans may overlap, but only
    ``certain`` spans can be nested in another. Null or empty text has no spans. Duplicate rows and rows with a null id
    are each scanned, other columns are not read, and empty input returns no rows. Text is never truncated, and no
    shuffle is required.
    """
    return _with_spans(documents.select("doc_id", "text"), model, "spans").drop("text")


def _redact_spans(text: Column, spans: Column) -> Column:
    def redact(encoded: Column, max_ends: Column) -> Column:
        def previous_end(i: Column) -> Column:
            return F.coalesce(F.get(max_ends, i - 1), F.lit(0))

        def mask_span(span: Column, i: Column) -> Column:
            segment = F.concat(
                cut(encoded, previous_end(i), span.byte_start),
                F.format_string("[%S]", span.kind),
            )
            return F.when(span.byte_start >= previous_end(i), segment)

        return F.concat_ws(
            "",
            F.transform(spans, mask_span),
            cut(encoded, previous_end(F.size(spans)), F.length(encoded)),
        )

    redacted = let(
        text.cast("binary"),
        lambda encoded: let(
            _running_max_end(spans), lambda max_ends: redact(encoded, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def redact_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span found by :func:`detect_pii` with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged and use the first span's placeholder. Null text
    stays null. If an ``n_chars`` column exists, it is recomputed for redacted rows.
    """
    spans_col = f"spans_{uuid4().hex}"
    detected = _with_spans(documents, model, spans_col)
    redacted = detected.withColumn(
        "text", evaluate_once(_redact_spans(F.col("text"), F.col(spans_col)))
    )
    if "n_chars" in documents.columns:
        length = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        redacted = redacted.withColumn("n_chars", length)
    return redacted.drop(spans_col)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the ``certain`` spans, plus all spans as ``kind:start:end``."""

    def serialize_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    detected = detect_pii(
        RawTables(spark, data_dir)["documents"],
        fit_span_model(generate_synthetic_examples(spark)),
    )
    certain_spans = F.filter("spans", lambda span: span.certain)
    counts = (
        count_certain_spans(generator.kind)
        for generator in GENERATORS
        if generator.check
    )
    digest = F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256")
    return detected.select(
        "doc_id", *counts, digest, serialize_spans(F.col("spans")).alias("spans")
    )

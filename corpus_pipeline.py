"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and sample.

Each stage takes the previous stage's output and returns documents with the same schema. See each operator for how it
handles nulls, empty texts and duplicate rows. Extra columns are passed through, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmart.llm.decontamination import drop_contaminated
from tillmart.llm.mixing import mix_documents
from tillmart.llm.near_duplicates import drop_near_duplicates
from tillmart.llm.pii import fit_span_model, redact_pii
from tillmart.llm.pii_examples import generate_synthetic_examples
from tillmart.llm.quality_classifier import (
    fit_quality_classifier,
    filter_by_quality_score,
)
from tillmart.llm.steps import run_steps
from tillmart.sources.raw import RawTables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``labels`` table and drop low-scoring documents. Null text is scored as empty."""
    return filter_by_quality_score(
        docs, fit_quality_classifier(docs, RawTables(spark, sf_dir)["labels"])
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% similarity of five-word shingles. Texts with no words are kept; IDs may be null."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, RawTables(spark, sf_dir)["benchmark"])


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders. All rows are kept, and null text stays null."""
    return redact_pii(docs, fit_span_model(generate_synthetic_examples(spark)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing by source, language and topic. Null is treated as its own category."""
    return mix_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and deleted once the next finishes.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return RawTables(spark, sf_dir)["documents"]
        *upstream_stages, (_, stage) = stages
        return run_steps(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)

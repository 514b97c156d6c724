"""Document quality scoring with a byte-level convolutional network over the full text."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import literal_frame
from tillmart.llm.batches import split_batches, utf8_bytes
from tillmart.llm.byte_network import ByteNetwork, TrainingConfig, fit_network
from tillmart.sources.raw import RawTables

MIN_SCORE = 0.7


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the classifier."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def _fit_in_one_task(sample: DataFrame, training: TrainingConfig) -> ByteNetwork:
    """Train on the bounded sample in a single executor task, collecting only the weights to the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            table = pa.Table.from_batches(all_batches).sort_by("doc_id")
            network = fit_network(
                utf8_bytes(table["text"].combine_chunks()),
                table["label"].to_numpy(),
                training,
            )
            yield pa.record_batch({"weights": [[param.tobytes() for param in network]]})

    untrained = ByteNetwork.untrained(training, np.random.default_rng(training.seed))
    if not (
        weight_rows := sample.repartition(1)
        .mapInArrow(fit_partition, "weights array<binary>")
        .collect()
    ):
        return untrained
    param_pairs = zip(weight_rows[0].weights, untrained, strict=True)
    return ByteNetwork(
        *(
            np.frombuffer(buffer, param.dtype).reshape(param.shape)
            for buffer, param in param_pairs
        )
    )


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6000,
    sample_bytes: int = 24 << 20,
    training: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Train a classifier for ``labels.quality`` on a seeded random sample of full texts outside the holdout set.

    The sample is capped at ``sample_rows`` texts and ``sample_bytes`` bytes, and excludes texts larger than a tenth of
    the byte limit. Null labels and ids are skipped, multiple labels per document are averaged, and rows are
    deduplicated. Without labels, every text scores 0.5.
    """
    train_labels = labels.where(
        F.col("quality").isNotNull() & ~is_held_out(F.col("doc_id"))
    )
    mean_labels = train_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("size", F.octet_length("text"))
    eligible = (
        texts.drop("text")
        .where(F.col("size") <= sample_bytes // 10)
        .join(mean_labels, "doc_id")
        .distinct()
    )
    rows = (
        eligible.orderBy(F.xxhash64("doc_id", F.lit(training.seed)), "doc_id", "size")
        .limit(sample_rows)
        .collect()
    )
    cumulative_bytes = accumulate(row.size for row in rows)
    selected_rows = [
        row
        for row, total in zip(rows, cumulative_bytes, strict=True)
        if total <= sample_bytes
    ]
    sample_keys = F.broadcast(
        literal_frame(documents.sparkSession, selected_rows, eligible.schema.toDDL())
    )
    sample = (
        texts.join(sample_keys, ["doc_id", "size"])
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    return _fit_in_one_task(sample, training)


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Return the probability that a text of any length is high quality. Null is scored as an empty string."""

    @F.arrow_udf("double")
    def score_texts(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            pa.record_batch({"text": texts}) for texts in text_batches
        ):
            yield pa.array(network.probabilities(utf8_bytes(batch["text"])))

    return score_texts(text)


def score_quality(
    documents: DataFrame, network: ByteNetwork, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` label (1 if at least ``min_score``, else 0).

    Text is never truncated, and null is scored as an empty string. Duplicate rows and rows with a null id are each
    scored, other columns are not read, and empty input returns no rows.
    """
    scored = documents.select(
        "doc_id", quality_score(F.col("text"), network).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def filter_by_quality_score(
    documents: DataFrame, network: ByteNetwork, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows scoring at least ``min_score``, preserving all columns. No shuffle is required."""
    return documents.where(quality_score(F.col("text"), network) >= min_score)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag whether its label was held out from training."""
    tables = RawTables(spark, data_dir)
    scores = score_quality(
        tables["documents"],
        fit_quality_classifier(tables["documents"], tables["labels"]),
    )
    return scores.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )

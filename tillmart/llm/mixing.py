"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

The three dimensions are correlated: sampling more of a source also samples more of its languages. Iterative
proportional fitting (raking) rescales the tokens sampled from each (source, language, topic) cell to each margin's
targets in turn until all are met. Sampling is without replacement, so each cell is capped at its available tokens.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import evaluate_once, literal_frame
from tillmart.llm.batches import hash_words, split_batches
from tillmart.llm.raking import (
    allocate_capped_targets,
    rake,
    with_capped_targets,
    with_raked_rate,
)
from tillmart.llm.steps import run_steps
from tillmart.operators.lookups import lookup_join
from tillmart.sources.raw import RawTables
from tillmart.storage.scratch import materialize

MARGINS = ("source", "lang", "topic")
_KEYWORD_BYTES = 7


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling ``token_share`` of all tokens, weighted by ``targets[margin][value]``.

    Weights need not sum to one, and values without a weight are excluded. A margin without targets uses its current
    shares raised to the power ``smoothing``, which flattens the distribution. ``token_column`` and ``topic_column``
    name precomputed columns. If unset, the token count is the word count, and the topic is the text's most frequent
    long word hashed into one of ``topics`` buckets. Up to ``memory_cells`` (source, language, topic) cells are raked
    on the driver and broadcast. Above that limit, raking is distributed and gives the same result.
    """

    token_share: float = 0.5
    targets: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    smoothing: float = 0.5
    token_column: str | None = None
    topic_column: str | None = None
    topics: int = 8
    seed: int = 0
    memory_cells: int = 1_000_000


def _calibrate_in_memory(totals: DataFrame, config: MixtureConfig) -> DataFrame:
    cells = (
        totals.select("cell.*", "n_tokens")
        .toArrow()
        .sort_by([(name, "ascending") for name in MARGINS])
    )
    tokens = cells["n_tokens"].to_numpy().astype(float)
    margin_weights = []
    for margin in reversed(MARGINS):
        encoded = (
            cells[margin].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        codes = encoded.indices.to_numpy()
        if margin in config.targets:
            weights = np.array(
                [
                    config.targets[margin].get(name, 0)
                    for name in encoded.dictionary.to_pylist()
                ],
                float,
            )
        else:
            weights = np.bincount(codes, tokens) ** config.smoothing
        margin_weights.append((codes, weights))
    supply = tokens * np.all(
        [weights[codes] > 0 for codes, weights in margin_weights], axis=0
    )
    token_budget = config.token_share * tokens.sum()
    margins = [
        (
            codes,
            allocate_capped_targets(weights, np.bincount(codes, supply), token_budget),
        )
        for codes, weights in margin_weights
    ]
    rates = totals.sparkSession.createDataFrame(
        cells.append_column("probability", [rake(supply, margins)])
    )
    return rates.select(F.struct(*MARGINS).alias("cell"), "probability")


def _calibrate_on_spark(totals: DataFrame, config: MixtureConfig) -> DataFrame:
    def build_target_weights(margin: str) -> DataFrame:
        rows = [
            ([value], float(weight))
            for value, weight in config.targets[margin].items()
            if weight > 0
        ]
        return literal_frame(
            totals.sparkSession, rows, f"{margin} array<string>, weight double"
        )

    # Wrap each join key in an array to make the joins null-safe.
    join_keys = (F.array(F.col("cell")[margin]).alias(margin) for margin in MARGINS)
    cells = totals.select("cell", *join_keys, F.col("n_tokens").alias("supply")).where(
        F.col("supply") > 0
    )
    target_weights = {margin: build_target_weights(margin) for margin in config.targets}
    for margin, weights in target_weights.items():
        cells = cells.join(weights, margin, "left_semi")
    token_budget = config.token_share * (totals.agg(F.sum("n_tokens")).first()[0] or 0)
    targets = {}
    for margin in reversed(MARGINS):
        grouped = totals.groupBy(F.array(F.col("cell")[margin]).alias(margin))
        weights = target_weights.get(margin) or grouped.agg(
            (F.sum("n_tokens") ** config.smoothing).alias("weight")
        )
        margin_supply = cells.groupBy(margin).agg(F.sum("supply").alias("supply"))
        targets[margin] = with_capped_targets(
            materialize(margin_supply.join(weights, margin)), token_budget
        )
    return with_raked_rate(cells, targets).select(
        "cell", F.col("rate").alias("probability")
    )


def _count_words_and_assign_topic(text: Column, num_topics: int) -> Column:
    def assign_topic(keywords: np.ndarray) -> str | None:
        distinct, counts = np.unique(keywords, return_counts=True)
        return (
            f"topic{distinct[counts.argmax()] % num_topics}" if len(distinct) else None
        )

    @F.arrow_udf("n_words bigint, topic string")
    def profile_texts(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            pa.record_batch({"text": texts}) for texts in text_arrays
        ):
            words, lengths = hash_words(batch["text"])
            keyword_indices = np.flatnonzero(lengths >= _KEYWORD_BYTES)
            keywords = np.split(
                words.values[keyword_indices],
                np.searchsorted(keyword_indices, words.offsets[1:-1]),
            )
            yield pa.StructArray.from_arrays(
                [
                    pa.array(words.sizes),
                    pa.array(map(assign_topic, keywords), pa.string()),
                ],
                ["n_words", "topic"],
            )

    return profile_texts(text)


def _profile_documents(
    documents: DataFrame, config: MixtureConfig, passthrough_col: Column
) -> DataFrame:
    text_profile = _count_words_and_assign_topic(F.col("text"), config.topics)
    tokens = F.col(config.token_column) if config.token_column else text_profile.n_words
    topic = F.col(config.topic_column) if config.topic_column else text_profile.topic
    margin_cols = zip(MARGINS, [F.col("source"), F.col("lang"), topic], strict=True)
    return documents.select(
        passthrough_col.alias("carried"),
        evaluate_once(
            F.struct(*(col.cast("string").alias(name) for name, col in margin_cols))
        ).alias("cell"),
        F.greatest(tokens, F.lit(0)).cast("bigint").alias("n_tokens"),
        (
            F.shiftrightunsigned(
                F.xxhash64(F.lit("mixture"), F.lit(config.seed), "doc_id"), 11
            )
            / 2.0**53
        ).alias("lot"),
    )


def _sample_documents(
    documents: DataFrame, config: MixtureConfig, passthrough_col: Column
) -> DataFrame:
    if unknown := config.targets.keys() - set(MARGINS):
        raise ValueError(f"targets can be set for {MARGINS}, not for {sorted(unknown)}")
    profiles = _profile_documents(documents, config, passthrough_col)
    totals = materialize(
        profiles.groupBy("cell").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    if totals.count() <= config.memory_cells:
        rates = F.broadcast(_calibrate_in_memory(totals, config))
    else:
        rates = run_steps(
            documents.sparkSession, lambda: _calibrate_on_spark(totals, config)
        )
    with_rates = profiles.join(rates, "cell", "left").fillna({"probability": 0.0})
    return with_rates.withColumn("kept", F.col("lot") < F.col("probability"))


def plan_mixture(
    documents: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, source, language, topic, token count, sampling ``probability`` and ``kept`` flag.

    The random draw depends only on the id and seed, so it is deterministic across runs and shared by rows with equal
    or null ids. A null source, language or topic is treated as its own category. Null or empty texts have no tokens
    and no topic, and cells with no tokens are not sampled. Other columns are read only if named in ``config``. Long
    texts are counted and sampled in full, ties between topic keywords are broken deterministically, and empty input
    returns no rows.
    """
    plan = _sample_documents(documents, config, F.col("doc_id"))
    return plan.select(
        F.col("carried").alias("doc_id"), "cell.*", "n_tokens", "probability", "kept"
    )


def mix_documents(
    documents: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the rows selected by :func:`plan_mixture`, preserving all columns.

    Texts are read twice, and shuffled only if there are too many cells to broadcast.
    """
    return (
        _sample_documents(documents, config, F.struct("*"))
        .where("kept")
        .select("carried.*")
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a sample of half the corpus tokens, with smoothed source, language and topic distributions."""
    return plan_mixture(RawTables(spark, data_dir)["documents"])

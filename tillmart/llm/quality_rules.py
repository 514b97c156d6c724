"""Quality rules with adaptive limits per language and source, using only built-in Spark functions.

Typical word lengths and symbol ratios differ between, say, German news and an English forum, so no signal has a fixed
threshold. Mergeable quantile sketches estimate each group's quartiles, and documents far outside them are rejected as
outliers. A percentile cutoff would instead drop some documents even from a completely clean source.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm.expressions import let
from tillmart.llm.quantile_sketch import estimate_quantiles, build_sketch
from tillmart.llm.row_keys import row_key, exclude_keys
from tillmart.sources.raw import RawTables
from tillmart.storage.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]


class QualitySignal(NamedTuple):
    """A ratio of two counts. ``least_spread`` is a floor on the interquartile range (IQR) for low-variance groups."""

    part: str
    whole: str
    least_spread: float
    can_be_too_low: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.75, can_be_too_low=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.04),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.08),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.06),
}


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams in ``windows``. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == F.get(entries, i - 1).window) | (
                entry.window == F.get(entries, i + 1).window
            )

        return F.sort_array(F.filter(entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, count: acc + count)

    indexed = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words)
    )


def _build_counts_struct(text: Column, words: Column, lines: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    windows = F.transform(
        start_words,
        lambda _, i: F.concat_ws(" ", *(words[i + n] for n in range(REPEAT_WINDOW))),
    )
    counts = [
        F.size(words),
        F.length(F.array_join(words, "")),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        F.size(lines) - F.size(F.array_distinct(lines)),
        let(windows, _count_repeated_words),
        F.size(lines),
        F.regexp_count(text, F.lit(r"\p{Lu}")),
    ]
    return F.struct(
        *(
            count.cast("bigint").alias(name)
            for name, count in zip(_COUNT_COLUMNS, counts, strict=True)
        )
    )


def compute_document_stats(documents: DataFrame) -> DataFrame:
    """Count words, symbols, lines and repeats in each full text, and apply the base length and repetition rules."""
    text = F.coalesce("text", F.lit(""))
    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    counts = let(
        all_words,
        lambda words: let(
            non_blank_lines, lambda lines: _build_counts_struct(text, words, lines)
        ),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    stats = documents.select("doc_id", "lang", "source", F.inline(F.array(counts)))
    return stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _signal_ratio(signal: QualitySignal) -> Column:
    return F.try_divide(signal.part, signal.whole)


def compute_adaptive_limits(
    stats: DataFrame, iqr_multiplier: float, min_group_size: int
) -> DataFrame:
    """Return one row per language and source, with each signal's ``low`` and ``high`` limit in ``limits``.

    The limits are ``iqr_multiplier`` IQRs beyond the quartiles of the documents that pass the base rules. A group with
    fewer than ``min_group_size`` such documents falls back to its language's limits, then to the corpus-wide limits.
    Both are computed by merging the group sketches. Each task sketches its own rows and only sketches are shuffled, so
    a very large source does not cause skew.
    """

    def iqr_bounds(name: str, signal: QualitySignal) -> Column:
        q1, q3 = (
            F.max(F.when(F.col("signal") == name, F.col(quartile)))
            for quartile in ("lower", "upper")
        )
        margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(signal.least_spread))
        low = q1 - margin if signal.can_be_too_low else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(name)

    def limits_by(keys: list[str], min_count: int) -> DataFrame:
        quartiles = estimate_quantiles(
            sketches, [*keys, "signal"], lower=0.25, upper=0.75
        ).where(F.col("n") >= min_count)
        return quartiles.groupBy(*keys).agg(
            F.struct(*(iqr_bounds(*item) for item in SIGNALS.items())).alias("limits")
        )

    # Wrap the join keys in structs so that joins on language and source are null-safe.
    keyed = stats.withColumns(
        {"group": F.struct("lang", "source"), "language": F.struct("lang")}
    )
    signal_map = F.map_from_arrays(
        F.lit(list(SIGNALS)), F.array(*map(_signal_ratio, SIGNALS.values()))
    )
    values = keyed.where("NOT base_failed").select(
        "group", "language", F.explode(signal_map).alias("signal", "x")
    )
    sketches = materialize(
        build_sketch(values, ["group", "language", "signal"], F.col("x"))
    )
    groups = keyed.select("group", "language").distinct()
    for level in ("group", "language"):
        groups = groups.join(
            limits_by([level], min_group_size).withColumnRenamed(
                "limits", f"of_{level}"
            ),
            level,
            "left",
        )
    return groups.select(
        "group.*",
        F.coalesce("of_group", "of_language", limits_by([], 0).scalar()).alias(
            "limits"
        ),
    )


def apply_quality_rules(
    documents: DataFrame, iqr_multiplier: float = 3.0, min_group_size: int = 50
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed`` and ``kept`` flags, and ``out_of_limits`` signals.

    Null text has no words and therefore fails. A null language or source forms its own group. Duplicate rows are each
    counted and evaluated, limits are inclusive, and other columns are not read. Text is never truncated, and empty
    input returns no rows.
    """
    stats = materialize(compute_document_stats(documents))
    group_key = F.struct("lang", "source").alias("group")
    # Materialize the limits so Spark knows their size: it broadcasts them if small and splits skewed groups otherwise.
    limits = materialize(
        compute_adaptive_limits(stats, iqr_multiplier, min_group_size).select(
            group_key, "limits"
        )
    )
    violations = [
        F.when(
            ~_signal_ratio(signal).between(
                F.col("limits")[name].low, F.col("limits")[name].high
            ),
            name,
        )
        for name, signal in SIGNALS.items()
    ]
    results = stats.select("*", group_key).join(limits, "group", "left")
    results = results.withColumn("out_of_limits", F.array_compact(F.array(*violations)))
    passes_rules = ~F.col("base_failed") & (F.size("out_of_limits") == 0)
    return results.select(
        "doc_id",
        *_COUNT_COLUMNS[:5],
        "base_failed",
        passes_rules.alias("kept"),
        "out_of_limits",
    )


def filter_by_quality_rules(
    documents: DataFrame, iqr_multiplier: float = 3.0, min_group_size: int = 50
) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, preserving all columns. Ids may be duplicated or null."""
    key = row_key("lang", "source")
    results = apply_quality_rules(
        documents.withColumn("doc_id", key), iqr_multiplier, min_group_size
    )
    return exclude_keys(
        documents, key, results.where("NOT kept").select(F.col("doc_id").alias("key"))
    )


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and the limits for its language and source."""
    return apply_quality_rules(RawTables(spark, data_dir)["documents"])

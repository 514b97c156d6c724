"""Helpers for building small synthetic corpora."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.frames import literal_frame

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = "score kept key node row carried cell spans group size label topic n_tokens data version place n a.b".split()


def words(rng: Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]


def random_text(rng: Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = random_text(rng, 1) + "x"
    return " ".join(tokens)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (id, text) or (id, text, lang, source), with extra columns to test name collisions."""
    records = [
        (
            *(row if len(row) > 2 else (*row, "en", "web")),
            row[1] and len(row[1]) or None,
        )
        for row in rows
    ]
    return with_clashing_columns(literal_frame(spark, records, DOCUMENT_COLUMNS))

"""Tests for word hashing, running totals and prefix scans against pure-Python reference implementations."""

from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import rows_of
from tillmart.llm.batches import hash_shingles, hash_words, split_batches
from tillmart.llm.expressions import prefix_scan
from tillmart.llm.steps import run_steps, with_running_totals
from tillmart.storage.files import Folder
from tillmart.storage.scratch import materialize

TEXTS = st.lists(
    st.none()
    | st.text("aAbÉé\0 \t\n\x0b\x1c", max_size=40)
    | st.text("ab", max_size=30),
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_shingle_hashes_match_iff_words_match(texts):
    hashes = hash_shingles(
        hash_words(pa.array(["cut off", *texts], pa.string())[1:])[0], 3
    )
    tokenized = [(text or "").encode().lower().split() for text in texts]
    expected = [
        [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))]
        for words in tokenized
    ]
    assert hashes.sizes.tolist() == [len(shingles) for shingles in expected]
    pairs = set(
        zip(
            hashes.values.tolist(),
            (shingle for row in expected for shingle in row),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({shingle for _, shingle in pairs})
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_split_batches_preserves_all_rows(texts):
    batches = list(
        split_batches([pa.record_batch({"text": pa.array(texts, pa.string())})], 16)
    )
    assert all(map(len, batches))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_running_totals_span_partitions(spark, many_tasks):
    totals = with_running_totals(
        spark.range(100), [F.desc("id")], total=F.col("id") % 7
    )
    expected = zip(
        range(99, -1, -1), accumulate(n % 7 for n in range(99, -1, -1)), strict=True
    )
    assert rows_of(totals) == sorted(expected)


def test_prefix_scan_sums_arrays_of_varying_length(spark):
    sums = spark.range(35).select(
        "id",
        prefix_scan(F.expr("slice(sequence(1, 40), 1, id)"), lambda a, b: a + b).alias(
            "sums"
        ),
    )
    assert rows_of(sums) == [
        (size, tuple(accumulate(range(1, size + 1)))) for size in range(35)
    ]


def test_run_steps_deletes_intermediate_files(spark):
    intermediates = []

    def build_result():
        intermediates.append(materialize(spark.range(3)))
        return intermediates[0].where("id > 0")

    assert rows_of(run_steps(spark, build_result)) == [(1,), (2,)]
    assert not any(
        Folder(spark, path).exists() for path in intermediates[0].inputFiles()
    )

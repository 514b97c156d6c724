"""End-to-end tests for the corpus pipeline stages, including edge-case rows and pass-through columns."""

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents, apply_random_edits, random_text
from tests.support import rows_of
from tillmart.frames import literal_frame

JUNK = range(100, 140)
COPY = 200
NEAR_COPY = 201
LEAK = 202
PRIVATE = 203


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = Random(0)
    path = tmp_path_factory.mktemp("corpus")
    texts, benchmark_item = {n: random_text(rng, 150) for n in range(100)}, random_text(
        rng, 30
    )
    texts |= {n: random_text(rng, 80).replace(" ", "### ") for n in JUNK}
    texts |= {
        COPY: texts[1],
        NEAR_COPY: apply_random_edits(rng, texts[2], 1),
        LEAK: f"{random_text(rng, 90)} {benchmark_item}",
    }
    # The email address is synthetic.
    texts |= {
        PRIVATE: f"{random_text(rng, 150)} jo@example.com",
        204: random_text(rng, 20_000),
        205: None,
        206: "",
    }
    rows = [
        (n, text, rng.choice(["en", None]), rng.choice(["a", "a", "b", None]))
        for n, text in texts.items()
    ]
    rows += [rows[3], (None, random_text(rng, 99), "en", "a")]
    make_documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels = [(n, int(n not in JUNK)) for n in texts]
    literal_frame(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    literal_frame(
        spark, [(0, benchmark_item)], "item_id bigint, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_produces_expected_output(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = []
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == expected_dtypes
        stage_outputs.append(rows_of(docs, "doc_id", "text"))
    filtered, deduplicated, decontaminated, redacted, mixed = stage_outputs

    unique_ids = [*range(100), LEAK, PRIVATE, 204, 205, 206]
    assert dict(filtered).keys() == {None, COPY, NEAR_COPY, *unique_ids}
    assert [doc_id for doc_id, _ in deduplicated] == [None, *unique_ids]
    assert decontaminated == [row for row in deduplicated if row[0] != LEAK]
    assert redacted == [
        (n, text and text.replace("jo@example.com", "[EMAIL]"))
        for n, text in decontaminated
    ]
    assert set() < set(mixed) < set(redacted)
    assert rows_of(corpus_pipeline.run(spark, folder), "doc_id", "text") == mixed


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_empty_output_with_same_schema(spark, folder, stage):
    empty_df = make_documents(spark, [])
    result = stage(spark, empty_df, folder)
    assert result.dtypes == empty_df.dtypes and rows_of(result) == []

"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import make_documents, apply_random_edits, random_text, words
from tests.support import rows_of
from tillmart.llm import near_duplicates
from tillmart.llm.batches import RaggedArray
from tillmart.llm.minhash import MinHash
from tillmart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def brute_force_groups(rows, shingle_size, threshold_pct):
    """Compute expected rows by pairwise Jaccard similarity. Assumes one text per ID and at most one with a null ID."""
    tokenized = {doc_id: (text or "").encode().lower().split() for doc_id, text in rows}
    shingles = {
        doc_id: {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for doc_id, tokens in tokenized.items()
    }
    groups = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            shingles[a]
            and groups[a] != groups[b]
            and 100 * len(shingles[a] & shingles[b])
            >= threshold_pct * len(shingles[a] | shingles[b])
        ):
            min_id, max_id = sorted(
                [groups[a], groups[b]], key=lambda doc_id: (doc_id is None, doc_id)
            )
            groups = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in groups.items()
            }
    expected = [(n, len(shingles[n]), groups[n], groups[n] == n) for n, _ in rows]
    return sorted(expected, key=lambda row: (row[0] is not None, row))


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shared", [0, 300, 540])
def test_corrected_jaccard_estimate_is_unbiased(bits, shared):
    minhash = MinHash(bits=bits)
    n_exclusive = (600 - shared) // 2
    unions = np.random.default_rng(0).integers(2**64, size=(100, 600), dtype=np.uint64)
    left, right = (
        minhash.pack(
            minhash.minima(RaggedArray(sets.ravel(), np.arange(101) * sets.shape[1]))
        )
        for sets in (unions[:, n_exclusive:], unions[:, :-n_exclusive])
    )
    assert minhash.estimate(left, right).mean() == pytest.approx(shared / 600, abs=0.02)


def test_groups_match_brute_force(spark, many_tasks):
    rng = Random(0)
    base_text = random_text(rng, 120)
    edit_chain = [random_text(rng, 150)]
    long_text = random_text(rng, 30_000)
    boundary_words = words(rng, 22)
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    base_variant = apply_random_edits(rng, base_text, 4)
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(0, 6)) for _ in range(150)),
        *(f"{base_variant} {n}" for n in range(40)),
        *edit_chain,
        *(random_text(rng, 40) for _ in range(30)),
        *[long_text, apply_random_edits(rng, long_text, 300)],
        *[
            " ".join(boundary_words),
            " ".join(boundary_words[:19]),
            " ".join(boundary_words[4:]),
        ],
        *[None, None, "", " \n", "One", "one ", "one two", "ONE\ttwo", "É", "é"],
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0]), (None, base_text)]
    groups = find_near_duplicate_groups(
        make_documents(spark, rows), MinHash(3, 85), tile_side=16
    )
    assert rows_of(groups) == brute_force_groups(rows, 3, 85)


def test_shared_template_alone_creates_no_comparison_tiles(spark, monkeypatch):
    rng = Random(2)
    original_open_tiles = near_duplicates._open_tiles
    tile_counts = []
    template = random_text(rng, 200)

    def spy_open_tiles(*args):
        tile_counts.append(original_open_tiles(*args).count())
        return original_open_tiles(*args)

    monkeypatch.setattr(near_duplicates, "_open_tiles", spy_open_tiles)
    documents = make_documents(
        spark,
        [(doc_id, f"{template} {random_text(rng, 30)}") for doc_id in range(1000)],
    )
    assert find_near_duplicate_groups(documents).where(
        "kept"
    ).count() == 1000 and tile_counts == [0]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = Random(1)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    documents = make_documents(
        spark,
        [
            (5, text),
            (2, apply_random_edits(rng, text, 2)),
            (7, other_text),
            (7, other_text),
            (8, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert rows_of(deduplicated_df, "doc_id") == [(2,), (7,), (8,)]


def test_deduplicates_by_text_with_duplicate_or_null_ids(spark):
    rng = Random(3)
    duplicated_text, second_text, third_text, null_id_text, base_text = (
        random_text(rng, 200) for _ in range(5)
    )
    similar_texts = [base_text, apply_random_edits(rng, base_text, 1)]
    unique_rows = [
        (1, duplicated_text),
        (2, second_text),
        (2, third_text),
        (None, null_id_text),
    ]
    duplicate_rows = [
        (2, apply_random_edits(rng, duplicated_text, 1)),
        (None, duplicated_text),
        (None, null_id_text),
    ]
    documents = make_documents(
        spark,
        [*duplicate_rows, *unique_rows, *((None, text) for text in similar_texts)],
    )
    actual = rows_of(drop_near_duplicates(documents), "doc_id", "text")
    assert len(actual) == 5 and set(actual) in [
        {*unique_rows, (None, text)} for text in similar_texts
    ]


def test_dropping_few_duplicates_does_not_shuffle_texts(spark, capsys):
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, [(1, "one two"), (2, "one two"), (3, "three")])
    )
    deduplicated_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out and rows_of(
        deduplicated_df, "doc_id"
    ) == [(1,), (3,)]


def test_empty_input_returns_no_groups(spark):
    assert rows_of(find_near_duplicate_groups(make_documents(spark, []))) == []

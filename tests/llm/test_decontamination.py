"""Tests that benchmark contamination is detected without flagging clean documents."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)
from tests.support import rows_of
from tillmart.frames import literal_frame
from tillmart.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
    choose_window_size,
)
from tillmart.llm.simhash import (
    HammingIndex,
    cumulative_bit_counts,
    window_fingerprints,
)


def make_benchmark(spark, rows):
    return with_clashing_columns(
        literal_frame(spark, rows, "item_id bigint, text string")
    )


@pytest.mark.parametrize("window", [1, 7, 255, 601])
def test_sliding_window_fingerprints_match_brute_force(window):
    features = np.random.default_rng(0).integers(2**64, size=1500, dtype=np.uint64)
    features[500:1200] = 2**64 - 1
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    expected = [
        np.packbits(2 * bits[i : i + window].sum(axis=0) > window)
        for i in range(len(bits) - window + 1)
    ]
    assert np.array_equal(
        window_fingerprints(cumulative_bit_counts(features, window), window).view(
            np.uint8
        ),
        np.ravel(expected),
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 7, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(2**64, size=50, dtype=np.uint64)
    bit_flips = np.packbits(rng.random((3000, 64)) < (radius + 1) / 64).view(np.uint64)
    queries = rng.choice(indexed, 3000) ^ bit_flips
    expected_pairs = np.argwhere(np.bitwise_count(queries[:, None] ^ indexed) <= radius)
    assert set(zip(*HammingIndex(indexed, radius).search(queries), strict=True)) == set(
        map(tuple, expected_pairs)
    )


def test_window_size_is_close_to_item_length():
    assert all(
        0.75 * n_bigrams <= choose_window_size(n_bigrams) <= n_bigrams
        for n_bigrams in range(4, 2000)
    )


def test_detects_contamination_across_positions_formats_and_small_edits(
    spark, many_tasks
):
    rng = Random(0)
    items = [random_text(rng, length) for length in [5, 6, 14, 23, 40, 59, 100, 400]]

    def add_context(passage):
        return f"{random_text(rng, 50)} {passage} {random_text(rng, 50)}"

    def get_excerpt(item_id, start, end):
        return " ".join(items[item_id].split()[start:end])

    contaminated = [
        *((item_id, add_context(text)) for item_id, text in enumerate(items)),
        (2, items[2]),
        (3, f"{random_text(rng, 60_000)} {items[3]}"),
        (4, add_context(items[4].upper().replace(" ", ",\n"))),
        (5, add_context(apply_random_edits(rng, items[5], 1))),
        (6, add_context(f"{get_excerpt(6, 0, 50)} put in {get_excerpt(6, 50, 100)}")),
    ]
    clean = [
        None,
        "",
        "yes",
        add_context(get_excerpt(6, 0, 60)),
        get_excerpt(4, 0, 20),
        get_excerpt(4, 20, 40),
    ]
    clean.append(add_context(apply_random_edits(rng, items[6], 9)))
    rows = list(enumerate([*(text for _, text in contaminated), *clean]))
    benchmark = make_benchmark(
        spark, [*enumerate(items), (2, items[2]), (20, None), (21, ""), (22, "yes")]
    )
    documents = make_documents(spark, [*rows, rows[0], (None, items[2])])
    flags = flag_contaminated(documents, benchmark, MatchConfig(block_words=200))
    expected = [(n, True, 1, item_id) for n, (item_id, _) in enumerate(contaminated)]
    expected += [(n, False, 0, None) for n, _ in rows[len(contaminated) :]]
    actual = rows_of(flags, "doc_id", "contaminated", "n_items", "item_id")
    assert actual == [(None, True, 1, 2), expected[0], *expected]


def test_flags_partial_overlap_at_but_not_below_threshold(spark):
    rng, texts, expected = Random(2), [], []
    items = [random_text(rng, n_shingles + 4) for n_shingles in range(5, 155, 5)]
    for item in map(str.split, items):
        min_length = (len(item) - 4) * 4 // 5 + 4
        for length in (min_length, min_length - 1):
            start = rng.randint(0, len(item) - length)
            excerpt = " ".join(item[start : start + length])
            texts += [
                excerpt,
                f"{random_text(rng, 40)} {excerpt} {random_text(rng, 40)}",
            ]
            expected += 2 * [length == min_length]
    flags = flag_contaminated(
        make_documents(spark, enumerate(texts)), make_benchmark(spark, enumerate(items))
    )
    assert rows_of(flags, "doc_id", "contaminated") == list(enumerate(expected))


def test_benchmark_boilerplate_is_not_contamination(spark):
    rng = Random(1)
    instructions = random_text(rng, 60)
    items = [f"{instructions} {random_text(rng, 8)}" for _ in range(40)]
    documents = make_documents(
        spark, [(1, f"{instructions} {random_text(rng, 30)}"), (2, items[7])]
    )
    clean_df = drop_contaminated(documents, make_benchmark(spark, enumerate(items)))
    assert clean_df.columns == documents.columns and rows_of(clean_df, "doc_id") == [
        (1,)
    ]


def test_rows_with_duplicate_or_null_ids_are_matched_independently_across_blocks(spark):
    rng = Random(3)
    items = [random_text(rng, 30) for _ in range(3)]
    clean_text = random_text(rng, 50)
    config = MatchConfig(block_words=30)
    rows = [(1, " ".join(items)), (1, clean_text), (None, items[2]), (None, clean_text)]
    documents = make_documents(spark, rows)
    benchmark = make_benchmark(spark, enumerate(items))
    matches = find_benchmark_matches(documents, benchmark, config)
    assert rows_of(matches, "doc_id", "item_id") == [(None, 2), (1, 0), (1, 1), (1, 2)]
    assert rows_of(
        drop_contaminated(documents, benchmark, config), "doc_id", "text"
    ) == [(None, clean_text), (1, clean_text)]


def test_handles_empty_tables(spark):
    rows = [(1, "one two three four five six")]
    assert rows_of(
        flag_contaminated(make_documents(spark, rows), make_benchmark(spark, []))
    ) == [(1, False, 0, None, 0.0)]
    assert (
        rows_of(
            flag_contaminated(make_documents(spark, []), make_benchmark(spark, rows))
        )
        == []
    )

"""Test that pages round-trip through WARC archives and that the merged index is sorted. All pages are synthetic."""

import gzip
import hashlib
import io
from datetime import UTC, datetime, timedelta
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import rows_of
from tillmart.frames import literal_frame
from tillmart.llm.run_merge import MergeConfig, loser_tree_merge
from tillmart.llm.warc import index_archives, read_payloads, write_archives
from tillmart.llm.warc_records import encode_record, read_records, url_key


def make_pages(spark, rows):
    pages_df = literal_frame(
        spark, rows, "page_id bigint, url string, html string, fetched timestamp"
    )
    return with_clashing_columns(pages_df).withColumns(
        {"digest": F.lit(1), "payload": F.lit(1)}
    )


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
@settings(deadline=None, database=None)
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(
        value for run in runs for value in run
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://user@WWW.Example.com:443/A/?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("example.net/a b\r\n", "net,example)/a%20b%0d%0a"),
    ],
)
def test_url_key_canonicalizes_to_surt(url, key):
    assert url_key(url) == key


@given(st.none() | st.text() | st.text(":/@?#[]a.1"))
@settings(deadline=None, database=None)
def test_url_key_is_always_printable_ascii(url):
    assert all("!" <= char <= "~" for char in url_key(url))


def test_truncated_archive_raises_error():
    with pytest.raises(ValueError, match="cut short"):
        list(
            read_records(
                io.BytesIO(encode_record({"WARC-Type": "response"}, b"page")[:-3])
            )
        )


def test_pages_round_trip_and_index_is_sorted_by_url_key_and_timestamp(
    spark, tmp_path, many_tasks
):
    rng = Random(0)
    start = datetime(2025, 1, 1, tzinfo=UTC)
    bodies = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n" * 20,
        random_text(rng, 40_000),
    ]
    urls = [None, "http://a.example/\r\nPage-ID: 7", *["http://hot.example/"] * 3]
    urls += [f"b.example/{i}" for i in range(4)]
    rows = [
        (
            i,
            rng.choice(urls),
            rng.choice([*bodies, random_text(rng, 30)]),
            start + timedelta(rng.randrange(9)),
        )
        for i in range(90)
    ]
    rows += [rows[0], (None, urls[2], bodies[3], None)]
    output_dir = tmp_path / "the crawl"
    archives_df = write_archives(
        make_pages(spark, rows), str(output_dir), F.col("fetched"), archive_bytes=3000
    )
    index_df = index_archives(
        archives_df, MergeConfig(fan_in=5, block_lines=3, range_blocks=4)
    )
    captures = sorted(index_df.collect())

    def build_expected_capture(page_id, html):
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html, _ in rows
            if (other_html or "") == (html or "") and other_id is not None
        )
        type_and_ref = (
            ("revisit", original_id)
            if len(payload) >= 100 and page_id not in (original_id, None)
            else ("response", None)
        )
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref

    actual = [
        (
            row.page_id,
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            row.refers_to,
        )
        for row in captures
    ]
    assert sorted(actual, key=str) == sorted(
        (build_expected_capture(page_id, html) for page_id, _, html, _ in rows), key=str
    )
    assert [row.position for row in captures] == list(range(1, len(rows) + 1))
    expected_keys = sorted(
        (url_key(url), f"{fetched_at or datetime(1970, 1, 1):%Y%m%d%H%M%S}")
        for _, url, _, fetched_at in rows
    )
    assert [(row.url_key, row.timestamp) for row in captures] == expected_keys
    hot_key_capture_numbers = [
        row.capture_number for row in captures if row.url_key == "example,hot)/"
    ]
    assert hot_key_capture_numbers == list(range(1, len(hot_key_capture_numbers) + 1))

    payloads = dict(rows_of(read_payloads(index_df)))
    assert set(payloads.values()) == {(html or "").encode() for _, _, html, _ in rows}
    archive_paths = list(output_dir.glob("*.warc.gz"))
    assert len(archive_paths) == archives_df.count() > 5
    assert all(
        gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        )
        for path in archive_paths
    )


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert (
        rows_of(
            index_archives(
                write_archives(make_pages(spark, []), str(tmp_path), F.col("fetched"))
            )
        )
        == []
    )

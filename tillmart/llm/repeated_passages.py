"""Exact substring deduplication: remove every passage that occurs more than once in a corpus, using a suffix array.

A byte-level suffix array would be tens of times the size of the corpus. This one is built over phrases
(content-defined chunks of about sixty bytes) and excludes phrases that occur only once. The longest common prefix
(LCP) of adjacent suffixes then resolves nearly all windows: a window is a duplicate if a match of whole phrases covers
it, and unique if its phrase sequence occurs nowhere else. The remaining windows, at either end of a match or in
low-entropy text that cannot be chunked, are compared byte by byte, so the result is byte-exact.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmart.llm.phrases import PhraseChunker, sliding_minimum
from tillmart.llm.steps import run_steps
from tillmart.llm.suffix_array import suffix_array
from tillmart.operators.lookups import lookup_join
from tillmart.sources.raw import RawTables
from tillmart.storage.scratch import materialize, materialize_result

_DOCUMENT_KEY = ["doc_id", "version"]
_SPAN_SCHEMA = "doc_id bigint, version bigint, start int, end int"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for removing repeats of at least ``min_bytes``. The other settings only affect performance.

    Suffixes are sorted by their first ``depth`` phrases, and a task compares at most ``task_windows`` windows at once.
    """

    min_bytes: int = 400
    depth: int = 9
    task_windows: int = 200_000


def _map_partitions(rows: DataFrame, func, schema_ddl: str) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, batching input and output to bound memory use."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(results: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(list, zip(*results, strict=True))), schema=arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, 256)
            for batch in batches
            for offset in range(0, len(batch), 256)
        )
        buffer, estimated_bytes = [], 0
        for result in func(
            row
            for chunk in chunks
            for row in zip(*chunk.to_pydict().values(), strict=True)
        ):
            buffer.append(result)
            estimated_bytes += 1024 + sum(
                len(value) for value in result if isinstance(value, bytes | list)
            )
            if estimated_bytes > 4 << 20:
                yield to_record_batch(buffer)
                buffer, estimated_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return rows.mapInArrow(process_partition, schema)


def _find_flagged_runs(
    flags: np.ndarray, labels: np.ndarray | None = None
) -> Iterator[tuple[int, int]]:
    """Return the first and last index of each run of consecutive true flags that share a label."""
    continues_run = (
        flags[1:] & flags[:-1] & (True if labels is None else labels[1:] == labels[:-1])
    )
    is_start = flags & ~np.append(False, continues_run)
    is_end = flags & ~np.append(continues_run, False)
    return zip(
        np.flatnonzero(is_start).tolist(), np.flatnonzero(is_end).tolist(), strict=True
    )


def _split_into_phrases(
    phrasing: PhraseChunker, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for *doc_key, data in rows:
        phrases = phrasing.phrases(phrasing.gram_hashes(data))
        _, num_phrases = phrasing.whole_phrases(
            phrases, phrases.starts[phrases.starts + phrasing.window <= len(data)]
        )
        yield *doc_key, phrases.symbols(data), not num_phrases.all()


def _find_repeated_phrase_runs(chunked_docs: DataFrame) -> DataFrame:
    """Return runs of consecutive phrases that each occur at least twice, as input strings for the suffix array."""
    phrases = chunked_docs.select(
        *_DOCUMENT_KEY, F.posexplode("symbols").alias("phrase", "symbol")
    )
    repeated = (
        phrases.groupBy("symbol").count().where(F.col("count") > 1).select("symbol")
    )
    run_id = F.col("phrase") - F.dense_rank().over(
        Window.partitionBy(*_DOCUMENT_KEY).orderBy("phrase")
    )
    runs = (
        lookup_join(phrases, repeated, ["symbol"], "left_semi")
        .withColumn("run", run_id)
        .groupBy(*_DOCUMENT_KEY, "run")
    )
    symbols = F.sort_array(F.collect_set(F.struct("phrase", "symbol"))).symbol
    phrase_runs = runs.agg(
        F.min("phrase").alias("first_phrase"), symbols.alias("symbols")
    )
    return materialize(
        phrase_runs.withColumn("string", F.monotonically_increasing_id())
    )


def _find_phrase_matches(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return the documents that may contain a repeat, with each phrase suffix's LCP against its two neighbours."""
    schema = (
        "doc_id bigint, version bigint, symbols array<bigint>, is_monotonous boolean"
    )
    chunked_docs = materialize(
        _map_partitions(
            texts, partial(_split_into_phrases, PhraseChunker(search.min_bytes)), schema
        )
    )
    phrase_runs = _find_repeated_phrase_runs(chunked_docs)
    suffixes = suffix_array(phrase_runs, search.depth).join(
        phrase_runs.drop("symbols"), "string"
    )
    match = F.array(F.col("first_phrase") + F.col("index"), "before", "after").alias(
        "match"
    )
    low_entropy_docs = chunked_docs.where("is_monotonous").select(*_DOCUMENT_KEY)
    candidates = suffixes.select(*_DOCUMENT_KEY, match).unionByName(
        low_entropy_docs, allowMissingColumns=True
    )
    return candidates.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_list("match").alias("matches")
    )


def _resolve_phrase_matches(
    search: RepeatSearchConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the duplicate spans confirmed by the suffix array, and the segments needed to check unresolved windows.

    A segment (``piece``) is a run of windows with the same minimum n-gram hash, its ``anchor``. A window equal to one
    in the preceding suffix is omitted, since that one represents it. Input rows must be grouped by document.
    """
    chunker = PhraseChunker(search.min_bytes)
    size = search.min_bytes
    for doc_key, doc_rows in groupby(rows, itemgetter(0, 1)):
        *_, data, matches = next(doc_rows)
        hashes = chunker.gram_hashes(data)
        phrases, window_starts = chunker.phrases(hashes), np.arange(
            len(data) - size + 1
        )
        phrase_idx, num_phrases = chunker.whole_phrases(phrases, window_starts)
        matches = np.array(matches, np.int64).reshape(-1, 3)
        lcp = np.zeros((2, len(phrases.starts) + 1), np.int64)
        lcp[:, matches[:, 0]] = matches[:, 1:].T
        matches_prev, matches_next = (
            (n > 0) & (phrases.ends[phrase_idx + n - 1] >= window_starts + size)
            for n in lcp[:, phrase_idx]
        )
        is_confirmed = matches_prev | matches_next
        is_candidate = lcp.max(axis=0)[phrase_idx + 1] >= np.minimum(
            num_phrases, search.depth
        )
        for first, last in _find_flagged_runs(is_confirmed):
            yield *doc_key, first, last + size, None, False, None
        anchors = sliding_minimum(hashes, size - chunker.gram + 1).view(np.int64)
        for first, last in _find_flagged_runs(is_candidate & ~matches_prev, anchors):
            is_unresolved = not is_confirmed[first : last + 1].all()
            yield *doc_key, first, last + size, int(
                anchors[first]
            ), is_unresolved, data[first : last + size]


def _find_duplicate_windows(size: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the spans of duplicate windows among each anchor's segments. Input rows must be grouped by anchor."""
    for _, occurrences in groupby(rows, itemgetter(0)):
        occurrences = list(occurrences)
        segment_counts = Counter(segment for *_, segment in occurrences)
        windows_by_segment = {
            segment: [segment[i : i + size] for i in range(len(segment) - size + 1)]
            for segment in segment_counts
        }
        window_counts = Counter(
            window for windows in windows_by_segment.values() for window in windows
        )
        runs = {
            segment: list(
                _find_flagged_runs(
                    np.array([window_counts[window] for window in windows])
                    * segment_counts[segment]
                    > 1
                )
            )
            for segment, windows in windows_by_segment.items()
        }
        for _, *doc_key, start, segment in occurrences:
            yield from (
                (*doc_key, start + first, start + last + size)
                for first, last in runs[segment]
            )


def _find_duplicate_windows_distributed(segments: DataFrame, size: int) -> DataFrame:
    """Like :func:`_find_duplicate_windows`, but shuffle individual windows, for anchors too frequent for one task."""

    def digest(data: Column) -> Column:
        return F.unhex(F.sha2(data, 256)).substr(1, 16)

    occurrences = segments.withColumn("content", digest(F.col("piece")))
    segment_counts = occurrences.groupBy("content", "piece").agg(
        F.count("*").alias("copies")
    )
    exploded = segment_counts.select(
        "*", F.explode(F.sequence(F.lit(0), F.length("piece") - size)).alias("at")
    )
    windows = exploded.withColumn(
        "window", digest(F.substring("piece", F.col("at") + 1, size))
    ).drop("piece")
    repeated = (
        windows.groupBy("window").agg(F.sum("copies").alias("n")).where(F.col("n") > 1)
    )
    duplicate_windows = lookup_join(windows, repeated, ["window"], "left_semi")
    # Windows that start less than one window length apart overlap, so each bucket merges into a single span.
    buckets = duplicate_windows.groupBy("content", F.floor(F.col("at") / size))
    spans = buckets.agg(F.min("at").alias("low"), F.max("at").alias("high"))
    start = F.col("start") + F.col("low")
    end = F.col("start") + F.col("high") + size
    return lookup_join(occurrences, spans, ["content"], "inner").select(
        *_DOCUMENT_KEY, start.alias("start"), end.alias("end")
    )


def _find_repeated_spans(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    size = search.min_bytes
    texts = texts.where(F.col("doc_id").isNotNull() & (F.length("data") >= size))
    matches = materialize_result(
        texts.sparkSession, lambda: _find_phrase_matches(texts, search)
    )
    candidates = (
        texts.repartition(*_DOCUMENT_KEY)
        .join(matches, _DOCUMENT_KEY)
        .sortWithinPartitions(*_DOCUMENT_KEY)
    )
    schema = f"{_SPAN_SCHEMA}, anchor bigint, is_open boolean, piece binary"
    classified = materialize(
        _map_partitions(candidates, partial(_resolve_phrase_matches, search), schema)
    )

    segments = classified.where(F.col("anchor").isNotNull())
    is_common = F.sum(F.col("end") - F.col("start") - size + 1) > search.task_windows
    anchors = segments.groupBy("anchor").agg(
        F.bool_or("is_open").alias("is_needed"), is_common.alias("is_common")
    )
    anchors = materialize(anchors.where("is_needed"))
    rare_segments = lookup_join(
        segments, anchors.where("NOT is_common"), ["anchor"], "left_semi"
    )
    by_anchor = (
        rare_segments.select("anchor", *_DOCUMENT_KEY, "start", "piece")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    spans = classified.where(F.col("anchor").isNull()).select(
        *_DOCUMENT_KEY, "start", "end"
    )
    spans = spans.union(
        materialize(
            _map_partitions(
                by_anchor, partial(_find_duplicate_windows, size), _SPAN_SCHEMA
            )
        )
    )
    common_segments = segments.join(
        materialize(anchors.where("is_common")), "anchor", "left_semi"
    )
    spans = spans.union(_find_duplicate_windows_distributed(common_segments, size))
    return spans.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_list(F.array("start", "end")).alias("spans")
    )


def _remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, data, spans in rows:
        removed = []
        for start, end in sorted(spans or []):
            if removed and start <= removed[-1][1]:
                removed[-1] = (removed[-1][0], max(removed[-1][1], end))
            else:
                removed.append((start, end))
        boundaries = [0, *(offset for span in removed for offset in span), len(data)]
        kept_bytes = b"".join(
            data[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        yield doc_id, len(data), removed, kept_bytes


def remove_repeated_passages(
    documents: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` byte spans and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere, in the same document or
    another. All occurrences are removed, including overlapping ones, and a span may split a multi-byte character.
    Null text is treated as empty. Rows with the same id and text count as one document, and rows with a null id are
    left intact and excluded from matching. Other columns are not read, texts are never truncated, and empty input
    returns no rows.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(data).alias("version"),
        data.alias("data"),
    )
    spans = run_steps(
        documents.sparkSession, lambda: _find_repeated_spans(texts, search)
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"
    return _map_partitions(
        texts.join(spans, _DOCUMENT_KEY, "left").drop("version"), _remove_spans, schema
    )


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeats of at least 400 bytes, with a hash of the remaining bytes."""
    return remove_repeated_passages(RawTables(spark, data_dir)["documents"]).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

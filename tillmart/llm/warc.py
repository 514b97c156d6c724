"""Archive web pages as WARC files and index the archives into capture histories sorted by URL key and timestamp.

Tasks read and write the files directly, so the folder must be a URI that PyArrow can open on every executor.
"""

import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm.run_merge import (
    BLOCK_SCHEMA,
    MergeConfig,
    split_into_blocks,
    merge_runs,
)
from tillmart.llm.steps import run_steps
from tillmart.llm.warc_records import (
    WarcRecord,
    encode_record,
    read_records,
    encode_target_uri,
    url_key,
)
from tillmart.operators.lookups import lookup_join
from tillmart.operators.ranking import with_global_row_number
from tillmart.sources.raw import RawTables
from tillmart.storage.files import Folder
from tillmart.storage.scratch import materialize, new_scratch_path

Batches = Iterator[pa.RecordBatch]
MIN_REVISIT_BYTES = 100
_EPOCH = datetime.fromtimestamp(0, UTC)
_MANIFEST_SCHEMA = "path string, n_records bigint, n_bytes bigint"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Index line fields. The space delimiter sorts before every character in the values, so lines sort field by field.
_INDEX_FIELDS = {
    "url_key": "string",
    "timestamp": "string",
    "record_id": "string",
    "record_type": "string",
    "url": "string",
    "page_id": "bigint",
    "payload_digest": "string",
    "payload_bytes": "bigint",
    "refers_to_record": "string",
    "archive": "bigint",
    "offset": "bigint",
    "length": "bigint",
}


def _get_record_identity(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return a capture's record ID, URI and date. The ID is deterministic, so any task can use it in a revisit."""
    uri = encode_target_uri(capture["url"])
    date = f"{_EPOCH + timedelta(seconds=capture['second']):%Y-%m-%dT%H:%M:%SZ}"
    name = f"{capture['page_id']} {uri} {date} {digest}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>", uri, date


def _encode_page_record(
    capture: dict, payload: bytes, digest: str, original: dict | None
) -> bytes:
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        **dict(
            zip(
                ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
                _get_record_identity(capture, digest),
                strict=True,
            )
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if capture["page_id"] is not None:
        fields["Page-ID"] = str(capture["page_id"])
    if is_revisit:
        names = ("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date")
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            **dict(zip(names, _get_record_identity(original, digest), strict=True)),
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return encode_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _write(folder: str, archive_bytes: int, batches: Batches) -> Batches:
    fs, path = _resolve_filesystem(folder)
    chunks = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    records = (
        _encode_page_record(**page) for chunk in chunks for page in chunk.to_pylist()
    )
    record = next(records, None)
    while record:
        file_name, count = f"{uuid4().hex}.warc.gz", 0
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid4().urn}>",
            "WARC-Date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=1 << 20
        ) as archive:
            size = archive.write(
                encode_record(
                    warcinfo, b"software: tillmart\r\nformat: WARC File Format 1.1\r\n"
                )
            )
            while record and (not count or size < archive_bytes):
                size, count, record = (
                    size + archive.write(record),
                    count + 1,
                    next(records, None),
                )
        yield pa.record_batch(
            {"path": [f"{folder}/{file_name}"], "n_records": [count], "n_bytes": [size]}
        )


def write_archives(
    pages: DataFrame, folder: str, fetched_at: Column, archive_bytes: int = 256 << 20
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the ``path`` of each archive.

    Identical payloads of at least 100 bytes are deduplicated: the page with the lowest ID is stored in full and the
    rest become revisit records. Rows that share that ID or have a null ID are also stored in full. Null HTML defaults
    to an empty payload, a null URL to ``about:blank`` and a null timestamp to the Unix epoch. Other columns are
    ignored, pages are never split across records, and empty input produces no archives.

    Each task attempt writes its own files. Only files from successful attempts are listed in the folder's ``manifest``
    table, which Spark commits, so executor loss cannot drop or duplicate pages. A folder can be written only once.
    """
    spark = pages.sparkSession
    folder = Folder(pages.sparkSession, folder).path
    payload = F.coalesce("html", F.lit("")).cast("binary")
    capture = F.struct(
        "page_id",
        "url",
        F.coalesce(F.unix_seconds(fetched_at), F.lit(0)).alias("second"),
    )
    captures = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    has_id = F.col("capture.page_id").isNotNull()
    by_digest = captures.where(
        has_id & (F.length("payload") >= MIN_REVISIT_BYTES)
    ).groupBy("digest")
    originals = (
        by_digest.agg(F.min("capture").alias("original"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    joined = captures.join(materialize(originals), "digest", "left").withColumn(
        "original", F.when(has_id, F.col("original"))
    )
    joined.mapInArrow(
        partial(_write, folder, archive_bytes), _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _format_index_line(record: WarcRecord, archive_id: int) -> str:
    fields = record.fields
    is_response = record.fields["WARC-Type"] == "response"
    payload = record.payload
    url = fields["WARC-Target-URI"]
    digest = (
        hashlib.sha256(payload).hexdigest()
        if is_response
        else fields.get("WARC-Payload-Digest", "").split(":")[-1]
    )
    values = (
        url_key(url),
        re.sub("[^0-9]", "", fields["WARC-Date"])[:14],
        fields["WARC-Record-ID"],
        fields["WARC-Type"],
        encode_target_uri(url),
        fields.get("Page-ID", ""),
        digest,
        len(payload) if is_response else "",
        fields.get("WARC-Refers-To", ""),
        archive_id,
        record.offset,
        record.length,
    )
    return " ".join(map(str, values))


def _build_sorted_runs(merging: MergeConfig, batches: Batches) -> Batches:
    for archive in (row for batch in batches for row in batch.to_pylist()):
        fs, path = _resolve_filesystem(archive["path"])
        with fs.open_input_stream(
            path, compression=None, buffer_size=1 << 20
        ) as stream:
            captures = (
                record
                for record in read_records(stream)
                if record.fields["WARC-Type"] in ("response", "revisit")
            )
            lines = sorted(
                _format_index_line(record, archive["archive"]) for record in captures
            )
        yield split_into_blocks(archive["archive"] - 1, lines, merging)


def index_archives(
    archives: DataFrame, merging: MergeConfig = MergeConfig()
) -> DataFrame:
    """Return the captures of the archives in ``path``, with a ``position`` ordered by URL key, timestamp and record ID.

    Each archive produces one sorted run, and the runs are merged. ``capture_number`` is the 1-based row number within a
    URL key. Revisits inherit the original record's payload size and digest, and hold its page ID in ``refers_to``.
    """
    archive_ids = with_global_row_number(
        archives.select("path").distinct(), ["path"], "archive"
    )
    num_archives = archive_ids.count()
    # Each row is small but represents a whole archive to read, so give each archive its own partition.
    partitioned = archive_ids.repartitionById(
        max(num_archives, 1), F.col("archive").cast("int")
    )
    runs = materialize(
        partitioned.mapInArrow(partial(_build_sorted_runs, merging), BLOCK_SCHEMA)
    )
    lines = merge_runs(runs, num_archives, merging).select(
        "position", F.split("line", " ").alias("values")
    )
    fields = (
        F.nullif(F.col("values")[index], F.lit("")).cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(_INDEX_FIELDS.items())
    )
    captures = lines.select("position", *fields)
    responses = captures.where(F.col("record_type") == "response").groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    responses = responses.agg(
        F.min(F.struct("page_id", "payload_bytes", "payload_digest")).alias("original")
    )
    start_positions = captures.groupBy("url_key").agg(
        F.min("position").alias("beginning")
    )
    joined = lookup_join(
        lookup_join(captures, start_positions, ["url_key"], "inner"),
        archive_ids,
        ["archive"],
        "inner",
    )
    # Fall back to the record's own ID to avoid skew on a null join key.
    joined = joined.withColumn(
        "refers_to_record", F.coalesce("refers_to_record", "record_id")
    )
    resolved_columns = {
        "payload_bytes": F.col("original.payload_bytes"),
        "payload_digest": F.coalesce("original.payload_digest", "payload_digest"),
        "refers_to": F.when(
            F.col("record_type") == "revisit", F.col("original.page_id")
        ),
        "capture_number": F.col("position") - F.col("beginning") + 1,
    }
    joined = lookup_join(joined, responses, ["refers_to_record"]).withColumns(
        resolved_columns
    )
    output_columns = [
        name for name in _INDEX_FIELDS if name not in ("refers_to_record", "archive")
    ]
    return joined.select(
        "position", "capture_number", *output_columns, "path", "refers_to"
    )


def read_payloads(captures: DataFrame) -> DataFrame:
    """Return the ``record_id`` and ``payload`` of each response record in the given index rows."""

    def fetch_payloads(batches: Batches) -> Batches:
        for capture in (row for batch in batches for row in batch.to_pylist()):
            fs, path = _resolve_filesystem(capture["path"])
            with fs.open_input_file(path) as archive:
                (record,) = read_records(
                    archive.get_stream(capture["offset"], capture["length"])
                )
            yield pa.record_batch(
                {"record_id": [capture["record_id"]], "payload": [record.payload]}
            )

    responses = captures.where(F.col("record_type") == "response").select(
        "record_id", "path", "offset", "length"
    )
    return responses.mapInArrow(fetch_payloads, "record_id string, payload binary")


def page_captures(
    spark: SparkSession, data_dir: str, fetched_at: datetime = _EPOCH
) -> DataFrame:
    """Archive all pages to scratch storage as a single crawl at ``fetched_at`` and return the capture index."""

    def archive_and_index() -> DataFrame:
        archives = write_archives(
            RawTables(spark, data_dir)["pages"],
            new_scratch_path(spark, "warc"),
            F.lit(fetched_at),
        )
        page_columns = [
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        ]
        return index_archives(archives).select(
            *page_columns, "url_key", "position", "capture_number"
        )

    return run_steps(spark, archive_and_index)

"""Stream sources and the shared runner for streaming jobs.

Jobs keep their state in tables instead of Spark's state store. They accept arbitrarily late data, so a watermark
could never evict that state, whereas a table partitioned by day lets a batch touch only the affected partitions.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmart.sources.raw import RawTables
from tillmart.storage.files import Folder
from tillmart.storage.scratch import scratch_scope
from tillmart.storage.table import CommitMetadata, Table
from tillmart.warehouse import TableSpec, Warehouse

# By default, Spark's file source ignores files much older than the newest one it has seen.
NO_AGE_LIMIT = {"maxFileAge": "36500d"}
BATCH_BYTES = 16 << 30
COMMIT_TIMEOUT = timedelta(minutes=10)


class SourceChangedError(RuntimeError):
    """Raised when a stream cannot continue without losing rows or retaining rows deleted from its source table."""


@dataclass(frozen=True)
class StreamSource:
    """A stream and a function that resolves each batch to its rows. A new ``generation`` uses a new checkpoint."""

    stream: DataFrame
    rows_of: Callable[[DataFrame], DataFrame] = lambda df: df
    generation: int = 0


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch. Spark replays a batch if the job stopped before completing it."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def marks(self) -> CommitMetadata:
        """The bookmark to commit with each of this batch's writes, so that replays can be detected."""
        return {self.stream_id: self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to the table."""
        return table.mark(self.stream_id, -1) >= self.number


def create_raw_source(
    raw: RawTables,
    name: str,
    batch_bytes: int = BATCH_BYTES,
    patience: timedelta = COMMIT_TIMEOUT,
) -> StreamSource:
    """Create a source of a raw table's existing and new rows, in whole-file batches of about ``batch_bytes``.

    Replaced and orphaned files are skipped. A batch waits up to ``patience`` for pending writes to commit. If the
    table is rewritten, e.g. by an erasure or a rollback, the stream fails and reprocesses everything on restart.
    """
    table = Table(raw.spark, f"{raw.folder}/{name}")
    generation = table.rewrites
    schema = raw[name].schema
    reader = raw.spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, **NO_AGE_LIMIT
    )
    if not table.exists:
        # Use a glob so that the path can match either a single file or a folder.
        return StreamSource(reader.parquet(f"{raw.folder}/{{{name}.parquet}}"))

    def get_committed_rows(batch_df: DataFrame) -> DataFrame:
        write_folders = [
            folder for (folder,) in batch_df.select("_write").distinct().collect()
        ]
        deadline = time.monotonic() + patience.total_seconds()
        while any(map(table.is_undecided, write_folders)):
            if time.monotonic() >= deadline:
                raise SourceChangedError(
                    f"a write to {name} has not finished; repeat it, then start this stream again"
                )
            time.sleep(0.2)
        current_folders = {folder.rpartition("/")[2] for folder in table.data_folders()}
        if table.rewrites != generation:
            raise SourceChangedError(
                f"{name} has been rewritten; start this stream again to rebuild its tables"
            )
        return batch_df.where(
            F.col("_write").isin(
                [folder for folder in write_folders if folder in current_folders]
            )
        ).drop("_write")

    stream_df = reader.option("recursiveFileLookup", True).parquet(table.data_path)
    write_folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return StreamSource(
        stream_df.withColumn("_write", write_folder), get_committed_rows, generation
    )


def start(
    name: str,
    source: StreamSource,
    warehouse: Warehouse,
    process_batch: Callable[[MicroBatch], None],
    interval: timedelta | None,
    derived_tables: Sequence[TableSpec] = (),
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or processes the available data and stops if it is None.

    The checkpoint is stored in the warehouse under ``name`` and advances only after ``process_batch`` returns.
    If there is no checkpoint yet, ``derived_tables`` are truncated first.
    """
    spark = warehouse.spark
    checkpoint_path = f"{warehouse.root}/_streams/{name}/{source.generation}"
    if not Folder(spark, checkpoint_path).exists():
        for table in map(warehouse.table, derived_tables):
            if table.exists:
                table.overwrite(table.read(days=()))

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            process_batch(
                MicroBatch(source.rows_of(batch_df), f"{name}-{stream_id}", batch_id)
            )

    trigger = (
        {"processingTime": f"{interval.total_seconds()} seconds"}
        if interval
        else {"availableNow": True}
    )
    writer = source.stream.writeStream.foreachBatch(handle_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint_path).start()

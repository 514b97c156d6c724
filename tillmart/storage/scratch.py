"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillmart.storage.files import COMPRESSION, TemporaryFolder

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder set by ``spark.checkpoint.dir``. It is optional only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_folders:
        folder = TemporaryFolder(spark, parent)
        folder.remove_at_exit()
        _application_folders[key] = folder.path
    return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing :func:`scratch_scope` or the application ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, so that long-running jobs do not accumulate them."""
    with TemporaryFolder(spark, get_checkpoint_folder(spark)) as folder:
        token = _scope_folder.set(folder.path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _write_and_read(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    codec: str | None = None,
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by, compression=codec)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage and read them back, so that they are computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics: a join broadcasts the rows if
    they are under Spark's broadcast threshold and shuffles them otherwise.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "rows"))


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate results it created."""
    path = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        return _write_and_read(build_df(), path)


@contextmanager
def materialized(
    rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the stored copy as soon as the block exits."""
    with TemporaryFolder(
        rows.sparkSession, get_checkpoint_folder(rows.sparkSession)
    ) as folder:
        yield _write_and_read(rows, f"{folder.path}/rows", partition_by, COMPRESSION)

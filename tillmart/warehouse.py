"""The warehouse: a folder of tables, each published with its declared layout, PII tags and data quality checks."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillmart.frames import ColumnTypes
from tillmart.governance.tags import tag_pii_columns
from tillmart.quality.checks import Check, Frames, enforce_checks
from tillmart.storage.files import Folder
from tillmart.storage.merge import upsert
from tillmart.storage.packing import ColumnEncoding
from tillmart.storage.scratch import new_scratch_path
from tillmart.storage.table import AuditCallback, Day, TableLayout, SchemaError, Table


@dataclass(frozen=True)
class TableSpec:
    """A table's data contract.

    ``key`` is the merge key, and ``locator`` names a date column that helps merges locate existing rows.
    ``day_column``, ``cluster_by`` and ``lookup_by`` define the :class:`TableLayout`. ``columns``, if given, enforces
    column names, order and types. ``personal`` maps columns to their PII category. ``checks`` must pass
    before a write is committed. ``tests`` run against the whole stored table once all marts are built.
    ``packing`` is the column encoding used to reduce shuffle size.
    """

    name: str
    key: Sequence[str] = ()
    locator: str | None = None
    day_column: str | None = None
    cluster_by: Sequence[str] = ()
    lookup_by: Sequence[str] = ()
    columns: ColumnTypes | None = None
    personal: Mapping[str, str] = field(default_factory=dict)
    checks: Sequence[Check] = ()
    tests: Sequence[Check] = ()
    packing: ColumnEncoding = ColumnEncoding()

    def admit(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the declared schema, if any, and return it with its PII columns tagged."""
        if self.columns and df.dtypes != list(self.columns.items()):
            raise SchemaError(
                f"{self.name} is declared as {list(self.columns.items())} but got {df.dtypes}"
            )
        return tag_pii_columns(df, self.personal)

    def audit(self, related: Frames | None) -> AuditCallback | None:
        """Return a callback that enforces the table's checks between write and commit, or None if it has none."""
        return (
            (
                lambda written_df: enforce_checks(
                    self.name, written_df, self.checks, related
                )
            )
            if self.checks
            else None
        )


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in shared scratch storage that lasts until the application ends."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec | str) -> Table:
        """Return the table for a spec or table name."""
        if isinstance(spec, str):
            return Table(self.spark, f"{self.root}/{spec}")
        layout = TableLayout(spec.day_column, spec.cluster_by, spec.lookup_by)
        return Table(self.spark, f"{self.root}/{spec.name}", layout, spec.packing)

    def table_names(self) -> list[str]:
        """Return the names of the tables that have at least one commit."""
        return [
            name
            for name in Folder(self.spark, self.root).names()
            if self.table(name).exists
        ]

    def publish(
        self, spec: TableSpec | str, df: DataFrame, related: Frames | None = None
    ) -> DataFrame:
        """Overwrite a table and return its stored rows. ``related`` holds the models that its checks reference."""
        spec = _as_spec(spec)
        table = self.table(spec)
        table.overwrite(spec.admit(df), audit=spec.audit(related))
        return table.read()

    def merge(
        self,
        spec: TableSpec,
        df: DataFrame,
        related: Frames | None = None,
        overwrite_days: Collection[Day] = (),
    ) -> DataFrame:
        """Upsert rows by key, fully replacing the ``overwrite_days`` partitions, and return the table's rows."""
        table = self.table(spec)
        audit = spec.audit(related)
        upsert(
            table,
            spec.admit(df),
            spec.key,
            locator=spec.locator,
            whole_days=overwrite_days,
            audit=audit,
        )
        return table.read()


def _as_spec(spec: TableSpec | str) -> TableSpec:
    return TableSpec(spec) if isinstance(spec, str) else spec

"""Row-level table operations. Each is a single commit that rewrites only the affected date partitions."""

from collections.abc import Collection, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.frames import union_all
from tillmart.operators.dedupe import (
    latest_per_key,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tillmart.operators.sieve import KeyBloomFilter
from tillmart.storage.scratch import materialized
from tillmart.storage.table import AuditCallback, Day, CommitMetadata, Table


def _collect_distinct_dates(df: DataFrame, column: str) -> set[Day]:
    """Collect a date column's distinct values to the driver. Dates have low cardinality, so the result is small."""
    return {
        day
        for (day,) in df.select(column)
        .distinct()
        .select(F.col(column).cast("string"))
        .collect()
    }


def get_partition_days(table: Table, *dfs: DataFrame) -> set[Day] | None:
    """Return the partition dates present in the DataFrames, or None if the table is not partitioned by day."""
    day_column = table.layout.day_column
    return (
        _collect_distinct_dates(
            union_all(df.select(day_column) for df in dfs), day_column
        )
        if day_column
        else None
    )


def build_day_filter(column: str, days: Collection[Day]) -> Column:
    """Build a predicate that checks whether a date column is in ``days``. It never evaluates to null."""
    matches_day = F.col(column).isNotNull() & F.col(column).isin(
        [F.lit(day).cast("date") for day in days if day]
    )
    return matches_day | F.col(column).isNull() if None in days else matches_day


def _candidates(
    target_df: DataFrame, source_df: DataFrame, locator: str | None
) -> DataFrame:
    if locator not in target_df.columns:
        return target_df
    return target_df.where(
        build_day_filter(locator, {None, *_collect_distinct_dates(source_df, locator)})
    )


def _build_key_filter(
    table: Table, df: DataFrame, keys: Sequence[str]
) -> KeyBloomFilter:
    """Build a Bloom filter over the keys in ``df``, cast to the table's key types."""
    key_schema = table.read(days=()).select(*keys).schema
    return KeyBloomFilter.of_keys(
        df.select(
            *[F.col(field.name).try_cast(field.dataType) for field in key_schema]
        ).toDF(*keys),
        keys,
    )


def _exclude_keys(
    target_df: DataFrame,
    excluded_df: DataFrame,
    keys: Sequence[str],
    bloom_filter: KeyBloomFilter,
) -> DataFrame:
    """Return the target rows whose key is not in ``excluded_df``. Only Bloom filter matches enter the anti join."""
    candidates_df, unmatched_df = bloom_filter.split(target_df)
    return union_all(
        [null_safe_anti_join(candidates_df, excluded_df, keys), unmatched_df]
    )


def upsert(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    *,
    newest_by: Sequence[str] = (),
    locator: str | None = None,
    whole_days: Collection[Day] = (),
    marks: CommitMetadata | None = None,
    audit: AuditCallback | None = None,
) -> None:
    """Upsert ``df`` into the table, replacing rows with matching keys and inserting the rest. Matching is null-safe.

    ``df`` must be unique by key. With ``newest_by``, an existing row is kept if it sorts later by those columns.
    ``audit`` runs only on ``df``. Existing rows passed it when they were written and must not block later merges.
    Partitions in ``whole_days`` are fully overwritten, including rows whose key is not in ``df``.

    Unless the partition column is part of the key, a row may move between partitions, so the existing keys are
    scanned to find its previous partition. ``locator`` names a date column determined by the key alone. Existing
    rows with other dates in that column cannot match, so Parquet statistics let the scan skip most of the table.
    """
    if not table.exists:
        table.overwrite(df, marks, audit)
        return
    with materialized(df) as source_df:
        if audit:
            audit(source_df)
        get_bloom_filter = cache(lambda: _build_key_filter(table, source_df, keys))
        if table.layout.day_column in (None, *keys):
            days = get_partition_days(table, source_df)
        else:
            candidates_df, _ = get_bloom_filter().split(
                _candidates(table.read(), source_df, locator)
            )
            days = get_partition_days(
                table, source_df, null_safe_semi_join(candidates_df, source_df, keys)
            )
        target_df = table.read(days=days and days - set(whole_days))
        days = days if days is None else days | set(whole_days)
        if newest_by:
            merged_df = latest_per_key(
                union_all([target_df, source_df]), keys, newest_by
            )
        else:
            merged_df = union_all(
                [
                    _exclude_keys(target_df, source_df, keys, get_bloom_filter()),
                    source_df,
                ]
            )
        table.replace_days(merged_df, days, marks)


def insert_missing(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Insert the rows whose key is not yet in the table, skipping the commit if there are none.

    ``df`` must be unique by key. If the partition column is part of the key, only matching partitions are scanned.
    """
    if not table.exists:
        table.append(df)
        return
    target_df = table.read(
        days=get_partition_days(table, df) if table.layout.day_column in keys else None
    )
    with materialized(null_safe_anti_join(df, target_df, keys)) as new_df:
        if not new_df.isEmpty():
            table.append(new_df)


def replace_rows(
    table: Table,
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    marks: CommitMetadata | None = None,
) -> None:
    """Delete the rows in ``old_df`` and insert ``new_df``. Both are re-evaluated, so they should be cheap to compute."""
    days = get_partition_days(table, old_df, new_df)
    retained_df = _exclude_keys(
        table.read(days=days), old_df, keys, _build_key_filter(table, old_df, keys)
    )
    table.replace_days(union_all([retained_df, new_df]), days, marks)


def update_where(
    table: Table, condition: Column, assignments: dict[str, Column]
) -> None:
    """Update columns in the rows that match the condition. Columns missing from the table are added."""
    days = get_partition_days(table, table.read().where(condition))
    target_df = table.read(days=days)
    column_types = dict(target_df.dtypes)

    def build_update_expr(name: str, value: Column) -> Column:
        if name not in column_types:
            return F.when(condition, value)
        return F.when(condition, value.cast(column_types[name])).otherwise(F.col(name))

    table.replace_days(
        target_df.withColumns(
            {
                name: build_update_expr(name, value)
                for name, value in assignments.items()
            }
        ),
        days,
    )


def delete_where(table: Table, condition: Column) -> None:
    """Delete the rows that match the condition. Rows where it evaluates to null are kept."""
    days = get_partition_days(table, table.read().where(condition))
    table.replace_days(table.read(days=days).where(~condition.eqNullSafe(True)), days)

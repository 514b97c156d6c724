"""Slowly changing dimensions (SCD Type 2). ``valid_from`` is inclusive and ``valid_to`` is exclusive."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.times import min_valid_from, max_valid_to
from tillmart.operators.neighbours import with_lag_and_lead


def comparison_key(values: Sequence[Column]) -> Column:
    """Combine values into a string array for change detection, treating null as an empty string."""
    return F.array(*[F.coalesce(value.cast("string"), F.lit("")) for value in values])


def unbounded_validity_columns() -> dict[str, Column]:
    """Return the validity columns for a dimension member with a single version."""
    return {
        "valid_from": min_valid_from(),
        "valid_to": max_valid_to(),
        "is_current": F.lit(True),
    }


def versions_from_changes(
    changes: DataFrame, key: str, changed_at: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build versions with no gaps or overlaps from change records that are unique by key and time.

    A new version starts at a key's first record and at each record that differs from the previous one in a
    tracked column. Each version takes its values from the record that started it.
    """
    tracked_values = comparison_key([F.col(column) for column in tracked_columns])
    version_starts = (
        with_lag_and_lead(changes, [key], changed_at, tracked_values)
        .where(~tracked_values.eqNullSafe(F.col("previous")))
        .select(*changes.columns, F.col("previous").isNull().alias("_is_first"))
    )
    return with_lag_and_lead(
        version_starts, [key], changed_at, F.col(changed_at)
    ).select(
        *changes.columns,
        F.when(F.col("_is_first"), min_valid_from())
        .otherwise(F.col(changed_at))
        .alias("valid_from"),
        F.coalesce("next", max_valid_to()).alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def apply_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    has_changed: Callable[[Column, Column], Column],
    first_valid_from: Column | None = None,
) -> DataFrame:
    """Merge a snapshot with unique, non-null keys into an SCD Type 2 history.

    The snapshot has the history's columns except ``valid_to``; its ``valid_from`` is the effective time of a change.
    ``has_changed`` receives the stored and snapshot rows as structs. For a changed key, the current version is closed
    and a new one is inserted. New keys start at ``first_valid_from``, if provided. All other rows are unchanged.
    """
    is_current = F.col("valid_to") == max_valid_to()
    row_struct = F.struct(*history.columns)
    current_df = history.where(is_current).select(key, row_struct.alias("stored"))
    incoming_df = snapshot.withColumn("valid_to", max_valid_to()).select(
        key, row_struct.alias("observed")
    )

    stored = F.col("stored")
    observed = F.col("observed")
    first_version = (
        observed
        if first_valid_from is None
        else observed.withField("valid_from", first_valid_from)
    )
    closed_version = stored.withField("valid_to", observed["valid_from"])
    versions = (
        F.when(stored.isNull(), F.array(first_version))
        .when(
            observed.isNotNull() & has_changed(stored, observed),
            F.array(closed_version, observed),
        )
        .otherwise(F.array(stored))
    )
    return history.where(~is_current).unionByName(
        current_df.join(incoming_df, key, "full").select(F.inline(versions))
    )

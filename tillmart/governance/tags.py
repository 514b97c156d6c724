"""PII column tags. Tags are stored as column metadata, so they persist with the table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = "pii"


def tag_pii_columns(df: DataFrame, pii_kinds: Mapping[str, str]) -> DataFrame:
    """Tag columns with the kind of PII they contain."""
    if missing_cols := set(pii_kinds) - set(df.columns):
        raise ValueError(f"cannot tag missing columns: {sorted(missing_cols)}")
    tagged_cols = {
        field.name: F.col(field.name).alias(
            field.name, metadata={**field.metadata, _TAG: pii_kinds[field.name]}
        )
        for field in df.schema
        if field.name in pii_kinds
    }
    return (
        df.select(*[tagged_cols.get(name, name) for name in df.columns])
        if tagged_cols
        else df
    )


def get_pii_columns(df: DataFrame) -> dict[str, str]:
    """Return a mapping of tagged column name to PII kind."""
    return {
        field.name: field.metadata[_TAG]
        for field in df.schema
        if _TAG in field.metadata
    }

"""Helpers for declaring schemas and for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Ordered mapping of column name to SQL type.
ColumnTypes = Mapping[str, str]


def to_ddl(columns: ColumnTypes) -> str:
    """Return the DDL schema string for the given columns."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with exact size statistics for the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return empty_frame(spark, struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that preserves the schema's column metadata."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
        for field in schema
    ]
    return spark.range(0).select(*columns).where(F.lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_max_value(df: DataFrame, column: Column | str) -> Any:
    """Return a column's maximum value, or None. Using it as a literal in later filters enables data skipping."""
    return df.agg(F.max(column)).first()[0]


def repartition_for_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a freshly read table across all cores if it has too few files to use them all.

    Use this before work whose per-row cost far exceeds that of a shuffle. Large tables are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        df.rdd.getNumPartitions() <= parallelism
        and 0 < len(df.inputFiles()) <= parallelism // 2
    )
    return df.repartition(parallelism, *partition_cols) if needs_repartition else df


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every downstream filter that references it, which
    would parse the same document repeatedly. A filter is never pushed below the generator that produces its column.
    """
    return F.explode_outer(F.array(expr))

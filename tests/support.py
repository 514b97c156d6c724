"""Helpers for loading sample data and comparing query results with their reference SQL."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from tillmart.sql_files import build_statement


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(
    data_dir: str, loaded_before: datetime | None = None
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        relation = connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        )
        if loaded_before and "_loaded_at" in relation.columns:
            relation = relation.filter(f"_loaded_at < TIMESTAMPTZ '{loaded_before}'")
        relation.create_view(path.stem)
    return connection


def run_reference_query(
    data_dir: str, query_name: str, loaded_before: datetime | None = None
) -> pa.Table:
    """Run the query's reference SQL in DuckDB and return the result as an Arrow table."""
    return (
        connect_duckdb(data_dir, loaded_before)
        .sql(build_statement(query_name))
        .to_arrow_table()
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return tuple(value) if isinstance(value, list) else value


def _sort_rows(rows: Iterable[Mapping]) -> list[tuple]:
    normalized_rows = [tuple(map(_normalize_value, row.values())) for row in rows]
    return sorted(
        normalized_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return _sort_rows((table.select(columns) if columns else table).to_pylist())


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "local time"
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_results_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the schemas (column names, order and types) and rows match, ignoring row order."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    actual_schema, expected_schema = (
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} instead of {expected_schema}"
    for actual_row, expected_row in zip(
        rows_of(actual), rows_of(expected), strict=False
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def area_under_curve(scores, labels) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    differences = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (differences > 0).mean() + (differences == 0).mean() / 2

"""Builders for small raw tables and landing zones. All names, addresses and numbers are synthetic."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillmart.frames import to_ddl, literal_frame
from tillmart.sources.feeds import FEED_BY_TABLE, LINEAGE_COLUMNS
from tillmart.sources.raw import RawTables

SALES_HEADER = ",".join(FEED_BY_TABLE["pos_sales_lines"].columns)


def at(text: str) -> datetime:
    """Parse ``MM-DD`` or ``MM-DD HH:MM[:SS]`` as a store-local datetime in 2025."""
    return datetime.fromisoformat(f"2025-{text}")


def day(text: str) -> date:
    return at(text).date()


def instant(text: str) -> datetime:
    return at(text).replace(tzinfo=UTC)


def _parse_typed_value(value, data_type: str):
    if not isinstance(value, str | int) or data_type in ("string", "int", "bigint"):
        return value
    return {"date": day, "timestamp": instant, "timestamp_ntz": at}.get(
        data_type, Decimal
    )(value)


def raw_rows(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Build a raw table DataFrame. Omitted feed columns are null, and lineage row numbers follow the list order."""
    columns = {**FEED_BY_TABLE[table].columns, **LINEAGE_COLUMNS}
    lineage = {"_file_name": f"{table}/dt=2025-09-01/file", "_loaded_at": "09-02"}
    records = [
        {**lineage, "_file_row_number": row_number, **row}
        for row_number, row in enumerate(rows, 1)
    ]
    return literal_frame(
        spark,
        [
            [
                _parse_typed_value(row.get(c), data_type)
                for c, data_type in columns.items()
            ]
            for row in records
        ],
        to_ddl(columns),
    )


def make_raw_tables(spark: SparkSession, **tables: list[dict]) -> RawTables:
    """Build all raw tables, leaving unspecified ones empty."""
    return RawTables(
        spark,
        "",
        tables={
            name: raw_rows(spark, name, tables.get(name, [])) for name in FEED_BY_TABLE
        },
    )


def line(
    transaction_id: str | None, sold_at: str | None = "09-01 10:00", **overrides
) -> dict:
    defaults = {
        "line_no": 1,
        "store_id": "S001",
        "sku": "A",
        "qty": 1,
        "unit_price": 10,
        "discount": 0,
    }
    return {
        "transaction_id": transaction_id,
        "sold_at": sold_at,
        "tender_type": "CASH",
        **defaults,
        **overrides,
    }


def order(order_id: str, ordered_at: str | None = "09-10 12:00", **overrides) -> dict:
    defaults = {
        "order_line": 1,
        "sku": "A",
        "qty": 1,
        "unit_price": 100,
        "order_status": "PLACED",
        "ship_country": "KE",
    }
    return {
        "order_id": order_id,
        "ordered_at": ordered_at,
        "customer_email": "ann@example.test",
        **defaults,
        **overrides,
    }


def count(snapshot_date: str | None, opening_qty: int | None, **overrides) -> dict:
    return {
        "snapshot_date": snapshot_date,
        "store_id": "S001",
        "sku": "A",
        "opening_qty": opening_qty,
        **overrides,
    }


def document(_loaded_at: str = "09-02", **fields) -> dict:
    return {"v": json.dumps(fields, default=str), "_loaded_at": _loaded_at}


def customer(customer_id: str = "C1", updated_at: str = "01-01", **overrides) -> dict:
    defaults = {
        "loyalty_id": "L1",
        "email": "ann@example.test",
        "loyalty_tier": "BRONZE",
    }
    return document(
        customer_id=customer_id, updated_at=at(updated_at), **defaults | overrides
    )


def make_touchpoint(
    event_id: str, event_ts: str, channel: str | None = "email", **overrides
) -> dict:
    defaults = {
        "event_type": "page_view",
        "customer_email": "ann@example.test",
        "anonymous_id": "D1",
    }
    return document(
        event_id=event_id,
        event_ts=at(event_ts),
        channel=channel,
        **defaults | overrides,
    )


def make_sales_record(
    transaction_id: str, qty: str = "1", sold_at: str = "2025-09-01 10:00:00"
) -> str:
    return f"{transaction_id},1,S001,A,{qty},10.00,0.00,,{sold_at},,CASH"


def write_landing_file(root: Path, path: str, *lines: str, ending: str = "\n") -> None:
    """Write a text file to the landing zone."""
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_bytes(ending.join(lines).encode())

"""Builders for small test tables. Rows specify only the columns relevant to a test; the rest use defaults."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyward.model import (
    TIMESTAMP_TYPE,
    MODEL_TABLES,
    MONEY_TYPE,
    RATE_TYPE,
    RESPONSE_LOG,
    STORED_AUDIT,
    TABLES,
    STRING_TYPE,
)

DEFAULT_TIMESTAMP = "2025-10-15 12:00"

_DEFAULT_VALUES = {
    "party_id": "P1",
    "party_type": "PERSON",
    "tax_id_type": "CPF",
    "tax_id": "0",
    "role_id": "C1",
    "role_type": "CUSTOMER",
    "category_id": "K1",
    "category_name": "Books",
    "item_id": "I1",
    "seller_id": "S1",
    "status": "ACTIVE",
    "price": 100,
    "currency": "BRL",
    "valid_from": "2025-01-01",
    "is_current": True,
    "order_id": "O1",
    "customer_id": "C1",
    "order_status": "PLACED",
    "order_item_id": "L1",
    "quantity": 1,
    "unit_price": 100,
    "payment_id": "Y1",
    "paid_amount": 100,
    "payment_status": "APPROVED",
    "paid_at": DEFAULT_TIMESTAMP,
    "invoice_id": "V1",
    "buyer_party_id": "P1",
    "seller_party_id": "P2",
    "issue_date": "2025-10-15",
    "invoice_status": "ISSUED",
    "total_invoiced": 100,
    "invoice_item_id": "N1",
    "net_amount": 100,
    "gross_amount": 118,
    "tax_type": "ICMS",
    "taxable_base": 100,
    "tax_rate": "0.18",
    "tax_amount": 18,
    "sweep_id": 1,
    "fetched_at": DEFAULT_TIMESTAMP,
    "http_status": 200,
    "created_at": DEFAULT_TIMESTAMP,
    "updated_at": DEFAULT_TIMESTAMP,
}

_ARROW_TYPES = {
    STRING_TYPE: pa.string(),
    TIMESTAMP_TYPE: pa.timestamp("us", "UTC"),
    MONEY_TYPE: pa.decimal128(18, 2),
    RATE_TYPE: pa.decimal128(18, 9),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "int": pa.int32(),
}


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _cast_value(value: object, data_type: str) -> object:
    if value is not None and data_type in (MONEY_TYPE, RATE_TYPE):
        return Decimal(str(value))
    if isinstance(value, str) and data_type != STRING_TYPE:
        return (
            parse_utc_timestamp(value)
            if data_type == TIMESTAMP_TYPE
            else date.fromisoformat(value)
        )
    return value


def build_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    columns = TABLES[table_name].columns
    records = []
    for row_number, row in enumerate(rows, start=1):
        assert (
            row.keys() <= columns.keys()
        ), f"{table_name} has no column {row.keys() - columns.keys()}"
        values = {**_DEFAULT_VALUES, "response_id": row_number, **row}
        records.append(
            {
                name: _cast_value(values.get(name), data_type)
                for name, data_type in columns.items()
            }
        )
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
        ),
    )


def write_extracts(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    for spec in (*MODEL_TABLES, RESPONSE_LOG, STORED_AUDIT):
        pq.write_table(
            build_arrow_table(spec.name, tables.pop(spec.name, [])),
            output_dir / f"{spec.name}.parquet",
        )
    assert not tables, f"no such tables: {list(tables)}"
    return str(output_dir)


def append_extract_file(
    data_dir: Path, table_name: str, rows: pa.Table, dated: str = DEFAULT_TIMESTAMP
) -> None:
    """Append a Parquet file to an extract directory. Streaming queries read the files in the order they were added."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = data_dir / "draft"
    mtime = parse_utc_timestamp(dated).timestamp() + file_index
    pq.write_table(rows, temp_path)
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(table_dir / f"{file_index}.parquet")


def detail_response(alert_id: str, **fields: object) -> dict:
    """Build a response log row with the JSON body for an alert detail request."""
    return {"alert_id": alert_id, "body": json.dumps({"alert_id": alert_id, **fields})}


def page_response(offset: int, *ids: str) -> dict:
    """Build a response log row for a listing page request."""
    return {"page_offset": offset, "body": json.dumps({"data": ids})}


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several. Nulls sort first and timestamps are in UTC."""
    rows = [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows

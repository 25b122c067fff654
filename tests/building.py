"""Test data builders. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kickstand.schema import DECLARED_TYPES, RENTAL, STAR_TABLES

NOON = datetime(2026, 1, 5, 12)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    DECLARED_TYPES["manual_rows"]["cells"]: pa.list_(
        pa.struct({"column_name": pa.string(), "literal": pa.string()})
    ),
}


def to_date_key(day: date) -> int:
    return int(f"{day:%Y%m%d}")


def days(first: date, count: int) -> list[dict]:
    return [
        {
            "date_key": to_date_key(day),
            "date_value": day,
            "day_of_month": day.day,
            "month": day.month,
            "year": day.year,
            "day_name": f"{day:%A}",
            "month_name": f"{day:%B}",
            "is_weekend": False,
        }
        for day in (first + timedelta(offset) for offset in range(count))
    ]


def province(n: int, **overrides) -> dict:
    return {
        "province_id": n,
        "province_name": f"P{n}",
        "autonomous_community": "North",
    } | overrides


def channel(n: int, **overrides) -> dict:
    return {"channel_id": n, "channel_name": f"Channel {n}"} | overrides


def payment_method(n: int, **overrides) -> dict:
    return {"payment_method_id": n, "method_name": f"Method {n}"} | overrides


def promo(n: int, **overrides) -> dict:
    return {
        "promo_id": n,
        "code": f"CODE{n}",
        "discount_type": "fixed",
        "discount_value": 5,
        "description": None,
    } | overrides


def branch(n: int, **overrides) -> dict:
    return {
        "branch_id": n,
        "branch_name": f"Branch {n}",
        "city": "Town",
        "province_id": 1,
        "address": f'Quay {n}, "rear"',
        "timezone": "Europe/Madrid",
    } | overrides


def motorcycle(n: int, **overrides) -> dict:
    return {
        "motorcycle_id": n,
        "plate": f"PLATE{n}",
        "brand": "Acme",
        "model": "Zip",
        "category": "scooter",
        "engine_cc": 125,
        "model_year": 2020,
        "color": "red",
        "has_gps": True,
        "status": "available",
    } | overrides


def customer(n: int, **overrides) -> dict:
    return {
        "customer_id": n,
        "first_name": f"First{n}",
        "last_name": f"Last{n}",
        "email": f"c{n}@mail.example",
        "phone": None,
        "nationality": "ES",
        "is_tourist": False,
        "created_date_key": 20240101,
    } | overrides


def booking(n: int, **overrides) -> dict:
    return {
        "rental_id": n,
        "booking_reference": f"B{n}",
        "customer_id": 1,
        "motorcycle_id": 1,
        "branch_pickup_id": 1,
        "branch_return_id": 1,
        "channel_id": 1,
        "payment_method_id": 1,
        "promo_id": None,
        "booking_date_key": 20240102,
        "pickup_date_key": 20240410,
        "return_date_key": 20240412,
        "rental_days": 2,
        "daily_rate": 50,
        "subtotal": 100,
        "discount_amount": 0,
        "tax_amount": 21,
        "total_amount": 121,
        "deposit_amount": 200,
        "deposit_status": "released",
        "damage_fee": 0,
        "traffic_fines": 0,
        "status": "completed",
        "created_at": datetime(2024, 1, 2, 9),
    } | overrides


def change(n: int, op: str, rental_id: int, minutes: float = 0, **overrides) -> dict:
    """Build a CDC event ``minutes`` after noon. A delete's payload has only ``rental_id`` set."""
    event_time = NOON + timedelta(minutes=minutes)
    row = dict.fromkeys(RENTAL.columns) if op == "delete" else booking(rental_id)
    metadata = {
        "change_id": n,
        "op": op,
        "changed_at": event_time,
        "received_at": event_time,
    }
    return metadata | row | {"rental_id": rental_id} | overrides


def manual_entry(n: int, table_name: str, row: Mapping, minutes: float = 0) -> dict:
    """Build a manual entry record with one cell per column of ``row``."""
    return {
        "entry_id": n,
        "table_name": table_name,
        "cells": [
            {"column_name": name, "literal": None if value is None else str(value)}
            for name, value in row.items()
        ],
        "entered_at": NOON + timedelta(minutes=minutes),
    }


def star(**tables: list[dict]) -> dict[str, list[dict]]:
    """Build a small, valid star schema dataset, with ``tables`` overriding the defaults."""
    return {
        "dim_province": [province(1), province(2)],
        "dim_calendar": days(date(2024, 1, 1), 182),
        "dim_channel": [channel(1), channel(2)],
        "dim_payment_method": [payment_method(1)],
        "dim_promo": [promo(1), promo(2)],
        "dim_branch": [branch(1), branch(2), branch(3, province_id=2)],
        "dim_motorcycle": [motorcycle(n) for n in (1, 2, 3)],
        "dim_customer": [customer(n) for n in (1, 2, 3)],
        "fact_rental": [booking(1), booking(2, customer_id=2, promo_id=2)],
    } | tables


def csv_line(values: Iterable) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def csv_file(name: str, rows: Iterable[dict | str | None]) -> list[str | None]:
    """Return CSV lines, with a header for star schema tables. Non-dict rows are used as is."""
    lines = [csv_line(row.values()) if isinstance(row, dict) else row for row in rows]
    return (
        [",".join(STAR_TABLES[name].columns), *lines] if name in STAR_TABLES else lines
    )


def csv_lines(deliveries: Mapping[int, Mapping[str, list]]) -> list[dict]:
    lines = [
        {"delivery_id": delivery_id, "table_name": name, "line_text": text}
        for delivery_id, tables in deliveries.items()
        for name, rows in tables.items()
        for text in csv_file(name, rows)
    ]
    return [{"line_id": n} | line for n, line in enumerate(lines, 1)]


def write_table(base_dir: Path, name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet part file to the table's directory."""
    column_types = DECLARED_TYPES[name]

    def cast_value(column: str, value):
        is_decimal = column_types[column].startswith("decimal") and value is not None
        return Decimal(str(value)) if is_decimal else value

    table_dir = base_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write and then rename so that a running streaming query never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_incomplete")
    (table_dir / "_incomplete").rename(part_file)


def write_source(base_dir: Path, **tables: list[dict]) -> str:
    """Write the test warehouse with ``tables`` as overrides. Raw input tables default to empty."""
    rows_by_table = star(**tables)
    for name in DECLARED_TYPES:
        write_table(base_dir, name, rows_by_table.get(name, []))
    return str(base_dir)


def write_export(export_dir: Path, tables: dict, line_ending: str = "\n") -> str:
    """Create ``export_dir`` and write one CSV file per table."""
    export_dir.mkdir()
    for name, rows in tables.items():
        text = "".join(line + line_ending for line in csv_file(name, rows))
        (export_dir / f"{name}.csv").write_bytes(text.encode())
    return str(export_dir)

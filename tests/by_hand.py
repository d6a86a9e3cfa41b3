"""Pure-Python reference implementation of the CSV load, used to verify Spark results."""

from __future__ import annotations

import csv
import io
import math
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fnmatch import fnmatchcase
from itertools import zip_longest

import pyarrow.parquet as pq
from pyspark.sql.types import IntegerType

from starloom.model import DATE_FIELDS, DIMENSIONS, MEASURES, RAW_FIELDS, Dimension


def read_archived_files(
    directory: str, name: str = "csv_files", **column_values
) -> dict[str, str]:
    filters = [(column, "=", value) for column, value in column_values.items()] or None
    table = pq.read_table(f"{directory}/{name}.parquet", filters=filters).to_pydict()
    return dict(sorted(zip(table["file_name"], table["file_text"])))


def parse_csv(text: str) -> tuple[list[str], list[list[str]]]:
    header, *records = list(csv.reader(io.StringIO(text, newline=""))) or [[]]
    return header, [record for record in records if record]


def scan(files: dict[str, str], fields=RAW_FIELDS) -> list[dict]:
    rows = []
    for name in (name for name in sorted(files) if fnmatchcase(name, "MOCK_DATA*.csv")):
        header, records = parse_csv(files[name])
        for row_no, record in enumerate(records, start=1):
            row = dict(zip_longest(header, record))
            rows.append(
                {"file_name": name, "row_no": row_no, **{f: row.get(f) for f in fields}}
            )
    return rows


def undeclared(files: dict[str, str]) -> dict[tuple[str, int], dict]:
    """Return the values of columns not in RAW_FIELDS, keyed by file name and row number."""
    extras = {}
    for name, text in files.items():
        header, records = parse_csv(text)
        for row_no, record in enumerate(records, start=1):
            row = dict(zip_longest(header, record))
            extras[name, row_no] = {
                field: row[field] for field in set(header) - set(RAW_FIELDS)
            }
    return extras


def extract_valid_attributes(sale: dict, dimension: Dimension) -> dict | None:
    """Return a published sale's dimension attributes, or None if any exceeds its column limit."""
    row = {a.name: sale[dimension.field_of(a)] for a in dimension.attributes}
    string_attributes = [a for a in dimension.attributes if a.max_length]
    too_long = any(len(row[a.name] or "") > a.max_length for a in string_attributes)
    return (
        None
        if too_long or abs(round_to_cents(row.get("weight", 0.0)) or 0) >= 10**6
        else row
    )


def number(text: str | None, is_whole: bool) -> float | None:
    text = (text or "").strip()
    if is_whole:
        is_valid = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        return int(text) if is_valid else None
    is_valid = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    return float(text) if is_valid and math.isfinite(float(text)) else None


def to_iso_date(text: str | None) -> str | None:
    parts = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", (text or "").strip())
    try:
        return parts and date(int(parts[3]), int(parts[1]), int(parts[2])).isoformat()
    except ValueError:
        return None


def round_to_cents(value: float) -> Decimal | None:
    amount = Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**8 else None


def expected_published_sales(rows: list[dict]) -> list[dict]:
    """Enrich raw rows in arrival order, aborting each file at its first invalid measure."""
    sales, aborted_files = [], set()
    for row in (row for row in rows if row["file_name"] not in aborted_files):
        measures = {
            n: number(row[n] or "0", dtype == IntegerType())
            for n, dtype in MEASURES.items()
        }
        if None in measures.values():
            aborted_files.add(row["file_name"])
        sales.append(
            row
            | measures
            | {f"{name}_sql": to_iso_date(row[name]) for name in DATE_FIELDS}
        )
    for dimension in DIMENSIONS:
        surrogate_keys = {}
        for index, sale in enumerate(sales):
            key = "|".join(
                (sale[field] or "").strip().lower() for field in dimension.key_fields
            )
            surrogate_key = surrogate_keys.setdefault(
                key or index, len(surrogate_keys) + 1
            )
            sale[dimension.id_column] = surrogate_key if key else 0
    return [sale for sale in sales if all(sale[name] is not None for name in MEASURES)]

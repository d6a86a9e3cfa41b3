"""Small synthetic input tables in which nearly every value is an edge case."""

from __future__ import annotations

import csv
import io
import json
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from starloom import model
from tests.support import START_TIME, make_arrow_table

PAW_EMOJI = "\N{PAW PRINTS}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"

EMAILS = [
    None,
    "",
    " \t",
    "a@x.example",
    " A@X.EXAMPLE\xa0",
    "ab@x.example",
    "b@x.example",
]
EMAILS += ["É@x.example", "é@x.example\x1f", *(f"p{n}@y.example" for n in range(12))]
TEXTS = [
    None,
    "",
    " ",
    "a",
    " A ",
    "a|b",
    "b|a",
    "b",
    "|",
    'say "hi", twice',
    "two\nlines",
    "\\",
]
LONG_TEXTS = [PAW_EMOJI * 20, PAW_EMOJI * 21, "x" * 100 + " ", "y" * 256]
PHONES = [
    None,
    "",
    "none",
    *(f"+9 {n}" for n in range(60)),
    *(f"9-{n}" for n in range(60)),
]
DECIMAL_STRINGS = [
    "",
    None,
    "1.005",
    "2.675",
    " 7 ",
    "-3.5",
    ".5",
    "2.",
    "1e3",
    "+4",
    "0",
    "0.004",
]
LARGE_DECIMAL_STRINGS = ["999999.995", "99999999.995", "1e10", "9999999999.994"]
INTEGER_STRINGS = [
    "",
    None,
    "1",
    "2",
    "-3",
    "+4",
    f"{IDEOGRAPHIC_SPACE}5",
    "007",
    "2147483647",
    "-2147483648",
]
INVALID_NUMBERS = [
    " ",
    "n/a",
    "1,5",
    "1e999",
    "NaN",
    "1.5d",
    "0x10",
    "1_000",
    "1;2",
    "\x001",
]
FEED_DATES = [
    None,
    "",
    "2/29/2023",
    "2024-01-01",
    "1/1/24",
    "1/1/0000",
    "1/1/2024 9:00",
]
FEED_DATES += [
    "2/29/2024",
    "02/29/2024\n",
    "1/2/2024",
    "12/31/2023",
    "1/1/0001",
    "10/10/1582",
]
ISO_DATES = [
    None,
    "",
    "2024-1-2",
    "2023-02-29",
    "0000-01-01",
    "2023-12-31",
    "2024-01-01",
]
ISO_DATES += ["2024-01-02", "0001-01-01"]
IDS = [None, 0, 1, 1, 1, 2, 3, 4, 5, 6, 7, 9, -1, 2**31]
FILE_NAMES = [
    "MOCK_DATA (2).csv",
    "MOCK_DATA (10).csv",
    "MOCK_DATA.csv",
    "MOCK_DATA+é 1%.csv",
]
FILE_NAMES += [
    f"MOCK_DATA{PAW_EMOJI}.csv",
    "MOCK_DATA\N{FULLWIDTH TILDE}.csv",
    "MOCK_DATA[a]{b}:*.csv",
]
UNDECLARED_COLUMNS = ["id", "a, b.c", "ID", "store_id", "row_no"]

SCHEMAS = {
    "sale_rows": model.RAW_SCHEMA,
    "csv_files": StructType().add("file_name", "string").add("file_text", "string"),
    "csv_arrivals": StructType()
    .add("file_name", "string")
    .add("drop_no", "integer")
    .add("file_text", "string"),
    "topic_messages": model.TOPIC_SCHEMA,
    "partitioned_messages": StructType(
        [
            StructField("delivery_no", LongType()),
            *model.TOPIC_SCHEMA[1:],
            *model.HEADERS[:2],
        ]
    ),
    "key_registry": model.REGISTRY_SCHEMA,
    "key_counters": StructType().add("dim_name", "string").add("last_id", "long"),
    "star_date": model.DIM_DATE.schema(),
    "star_fact": model.FACT_SALES.schema(),
    **{f"star_{dim.name}": dim.table.schema() for dim in model.DIMENSIONS},
}


def write_tables(folder: Path, **tables: list) -> str:
    """Write each table as two Parquet files and return the folder. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir()
        for part in (0, 1):
            arrow_table = make_arrow_table(tables.get(name, [])[part::2], schema)
            pq.write_table(arrow_table, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    return write_tables(folder)


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)
    row_numbers = [*range(-3, 30), 65_535, 65_536, 2**40, -(2**50)]
    registry = [
        ("customer", "a@x.example", 3),
        ("customer", "b@x.example", 3),
        ("store", "|", 0),
    ]
    registry += [
        ("product", "a|b|a", 50),
        ("seller", "p1@y.example", 0),
        ("planet", "mars", 1),
    ]
    registry += [("supplier", "A@X.EXAMPLE", 2), ("supplier", "p2@y.example", -4)]
    return write_tables(
        folder,
        sale_rows=[
            {"file_name": name, "row_no": row_no, **record}
            for name in FILE_NAMES
            for row_no, record in zip(
                rng.sample(row_numbers, 30), _random_records(rng, 30)
            )
        ],
        csv_files=_random_csv_files(rng),
        topic_messages=_random_messages(rng),
        key_registry=registry,
        key_counters=[
            ("customer", 40),
            ("product", 2),
            ("supplier", -9),
            ("planet", 99),
        ],
        star_date=[
            (n, _random_date(rng), None, None, None, None, None) for n in range(1, 25)
        ],
        star_fact=[
            _random_fact_row(rng, sale_id)
            for sale_id in rng.sample(range(-5, 900), 600)
        ],
        **{f"star_{dim.name}": _members(rng, dim) for dim in model.DIMENSIONS},
        csv_arrivals=[
            (name.replace("(", "(0"), index % 2 + 1, text)
            for index, (name, text) in enumerate(_random_csv_files(rng))
        ],
        partitioned_messages=[
            (
                *row,
                rng.choice([-1, 1, 2**40]),
                rng.choice([*range(-2, 90), 4096, 2**63 - 1]),
            )
            for row in _random_messages(rng)
        ],
    )


def _random_value(rng: Random, field: str) -> str | None:
    if field in model.MEASURES or field in ("id", "customer_age"):
        is_integer = model.MESSAGE_FIELDS[field] == IntegerType()
        if rng.random() < 0.004:
            return rng.choice(INVALID_NUMBERS + ["3.0", "2147483648"] * is_integer)
        return rng.choice(
            INTEGER_STRINGS
            if is_integer
            else DECIMAL_STRINGS * 2 + LARGE_DECIMAL_STRINGS
        )
    choices = {"email": EMAILS, "date": FEED_DATES, "phone": PHONES}.get(
        field.split("_")[-1]
    )
    return rng.choice(choices or (LONG_TEXTS if rng.random() < 0.05 else TEXTS))


def _random_records(rng: Random, count: int) -> list[dict]:
    """Generate raw records. Every eighth uses a shared seed to create duplicates across files."""
    record_rngs = (
        Random(rng.randrange(3)) if n % 8 == 0 else rng for n in range(count)
    )
    return [
        {field: _random_value(record_rng, field) for field in model.RAW_FIELDS}
        for record_rng in record_rngs
    ]


def _random_csv_files(rng: Random) -> list[tuple[str, str]]:
    files = [("MOCK_DATA empty.csv", ""), ("MOCK_DATA header.csv", "id,id, id")]
    files.append(("MOCK_DATA headless.csv", "\nid\n1\n"))
    for name in [*FILE_NAMES, "mock_data.csv", "MOCK_DATA.csv.bak"]:
        header = rng.sample(model.RAW_FIELDS, 42) + rng.choice([[], UNDECLARED_COLUMNS])
        buffer = io.StringIO()
        csv.writer(buffer).writerow(header)
        for record in _random_records(rng, 20):
            cells = [record.get(field, '"}') for field in header] + ["surplus"]
            writer = csv.writer(
                buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\r\n\n"])
            )
            writer.writerow(cells[: rng.choice([30, 42, 42, 48])])
        files.append((name, buffer.getvalue().rstrip("\r\n")))
    return files


def _random_messages(rng: Random) -> list[tuple]:
    rows = []
    for offset in sorted(rng.sample(range(-10, 2**33), 300)):
        body = {
            name: _random_value(rng, name) for name in rng.sample(model.RAW_FIELDS, 40)
        }
        body |= {f"{name}_sql": rng.choice(ISO_DATES) for name in model.DATE_FIELDS}
        body |= {
            name: rng.choice([*IDS, " 2", "none", 1.0, True])
            for name in model.ID_COLUMNS
        }
        body["product_price"] = rng.choice(
            [1.005, 1.01, 2, "2.00", 0, -1, None, [2], 1e8]
        )
        body["nested"] = rng.choice([{"store_id": 5}, [], None, False, "s"])
        edge_cases = [
            None,
            "",
            " ",
            "{}",
            "[{}]",
            "null",
            "7",
            '{"id": 1',
            '{"id": 1} x',
            "{'id': 1}",
        ]
        value = rng.choice(edge_cases) if rng.random() < 0.1 else json.dumps(body)
        sent_at = START_TIME + timedelta(minutes=15 * rng.randrange(120))
        row = sent_at, rng.choice([None, "", "k", "K"]), value
        rows.append(
            (offset, *(rng.choice(rows)[1:] if rows and offset % 9 == 0 else row))
        )
    rng.shuffle(rows)
    return rows


def _random_date(rng: Random) -> date | None:
    day_offsets = [0, 1, 1, 30, 31, 62, 95, 130, 370, 400]
    return rng.choice(
        [None, *(date(2022, 12, 1) + timedelta(days=n) for n in day_offsets)]
    )


def _members(rng: Random, dimension: model.Dimension) -> list[tuple]:
    def random_attribute(column: model.ColumnSpec):
        if column.type == DateType():
            return _random_date(rng)
        if isinstance(column.type, DecimalType):
            return rng.choice(
                [None, Decimal(0), Decimal(2), Decimal("4.5"), Decimal(-1)]
            )
        if column.type == IntegerType():
            return rng.choice([None, 1, 2])
        return (
            rng.choice(EMAILS[:7])
            if column.name == "email"
            else _random_value(rng, column.name)
        )

    creation_times = [None, START_TIME, START_TIME + timedelta(days=5000)]
    return [
        (
            member_id,
            *map(random_attribute, dimension.attributes),
            rng.choice(creation_times),
        )
        for member_id in (-2, 0, 1, 2, 3, 4, 5, 6, 8, 10, 11, 12)
    ]


def _random_fact_row(rng: Random, sale_id: int) -> tuple:
    totals = [None, *map(Decimal, ("0", "1.50", "-1.50", "20", "9999999999.99"))]
    return (
        sale_id,
        rng.choice([None, *range(26)]),
        *(rng.choice(IDS) for _ in model.DIMENSIONS),
        rng.choice([None, 0, -1, 1, 1, 2, 2**31 - 1]),
        rng.choice(totals),
        rng.choice([None, START_TIME, START_TIME + timedelta(days=1)]),
    )

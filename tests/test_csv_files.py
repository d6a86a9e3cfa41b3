from __future__ import annotations

import csv
import io
import os
from pathlib import Path
from random import Random

import pytest

from starloom.model import RAW_FIELDS
from starloom.plans.export import export_csv
from starloom.queries.checks import csv_header_drift
from starloom.queries.ingest import scan_csv_files
from starloom.sources.landing import Landing, restore_landing
from tests import by_hand
from tests.awkward import SCHEMAS
from tests.support import assert_same_rows, make_df, settings, values

FIELDS = ("a", "b", "c")


def land(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def random_cells(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices('ab ,"\n\\é', k=rng.randrange(6))) for _ in range(count)
    ]


def random_file(rng: Random) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(rng.choices([*FIELDS, "x\ny"], k=4))
    for _ in range(60):
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"]))
        writer.writerow(random_cells(rng, rng.randrange(6)))
        if rng.random() < 0.1:
            buffer.write('12" bowl,it"s\n')
    return buffer.getvalue()


def test_scan_parses_each_file_with_its_own_header(spark, tables_dir):
    rows = scan_csv_files(spark, tables_dir).toArrow().to_pylist()
    assert_same_rows(rows, by_hand.scan(by_hand.read_archived_files(tables_dir)))


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0])
def test_scan_distinguishes_empty_from_null_and_uses_last_duplicate_column(
    spark, tmp_path, whole_file_bytes
):
    files = {"MOCK_DATA.csv": 'b,a,b\r\n1,,""\n\n2,x\r\n \n3,"y,""z""\n\n",4,surplus'}
    landing = Landing(
        land(tmp_path, files), fields=FIELDS, whole_file_bytes=whole_file_bytes
    )
    assert values(landing.scan(spark), "row_no", *FIELDS) == [
        (1, "", "", None),
        (2, "x", None, None),
        (3, None, None, None),
        (4, 'y,"z"\n\n', "4", None),
    ]


@pytest.mark.parametrize("split_bytes", [11, 97])
def test_large_file_records_are_independent_of_split_boundaries(
    spark, at_scale, tmp_path, split_bytes
):
    rng = Random(split_bytes)
    files = {f"MOCK_DATA {n}.csv": random_file(rng) for n in range(2)}
    files |= {
        "MOCK_DATA small.csv": "a\n1\n",
        "MOCK_DATA headless.csv": "\n" + "a,b\n" * 9,
    }
    landing = Landing(land(tmp_path, files), fields=FIELDS, whole_file_bytes=10)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        rows = landing.scan(spark).toArrow().to_pylist()
    assert_same_rows(rows, by_hand.scan(files, FIELDS))


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0])
def test_bom_and_unclosed_quote_parse_consistently_at_any_file_size(
    spark, tmp_path, whole_file_bytes
):
    files = {
        "MOCK_DATA1.csv": "\N{BYTE ORDER MARK}a,b\n1,2\n",
        "MOCK_DATA2.csv": "\N{BYTE ORDER MARK}a,b\n3,4",
        "MOCK_DATA3.csv": 'a,b\n"x\ny","open\n\n5,6\n\r\n"",7\n',
    }
    landing = Landing(
        land(tmp_path, files), fields=FIELDS, whole_file_bytes=whole_file_bytes
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "7"}):
        records, _ = landing.scan_recent(spark, done=None)
        rows = values(records, "file_name", "row_no", "a", "b", "undeclared")
    assert [row[1:] for row in rows] == [
        (1, None, "2", {"\N{BYTE ORDER MARK}a": "1"}),
        (1, None, "4", {"\N{BYTE ORDER MARK}a": "3"}),
        (1, "x\ny", "open", {}),
        (2, "5", "6", {}),
        (3, "", "7", {}),
    ]


def test_restore_preserves_long_and_special_character_file_names(spark, tmp_path):
    names = sorted(
        f"MOCK_DATA{suffix}.csv" for suffix in ("é" * 120, "%" * 240, "%2F%25%/:+")
    )
    archive = make_df(
        spark, [(name, "id\n1") for name in [*names, ".."]], SCHEMAS["csv_files"]
    )
    assert (
        values(restore_landing(archive, str(tmp_path)).scan(spark), "file_name")
        == names
    )


def test_million_character_field_is_not_truncated(spark, tmp_path):
    cell = 'x"\n,' * 250_000
    text = 'a,b\n"{}",end\n'.format(cell.replace('"', '""'))
    landing = Landing(land(tmp_path, {"MOCK_DATA.csv": text}), fields=FIELDS)
    assert values(landing.scan(spark), "a", "b") == [(cell, "end")]


def test_scan_is_empty_when_no_files_match_or_directory_is_missing(spark, tmp_path):
    land(tmp_path, {"mock_data.csv": "id\n1\n"})
    for folder in (tmp_path, tmp_path / "missing"):
        raw = Landing(str(folder)).scan(spark)
        assert raw.columns == ["file_name", "row_no", *RAW_FIELDS]
        assert raw.isEmpty()


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0])
def test_scan_recent_skips_old_processed_files(spark, tmp_path, whole_file_bytes):
    names = [f"MOCK_DATA{n}.csv" for n in range(3)]
    folder = land(tmp_path, dict.fromkeys(names, "a\n1"))
    for day, name in enumerate(names, start=1):
        os.utime(tmp_path / name, (0, day * 86_400))
    landing = Landing(folder, fields=FIELDS, whole_file_bytes=whole_file_bytes)
    for count in (1, 3):
        processed_files = make_df(
            spark, [(name,) for name in names[:count]], "file_name string"
        )
        records, files = landing.scan_recent(spark, processed_files)
        assert (
            values(records, "file_name") == values(files, "file_name") == names[count:]
        )


def test_restore_prevents_path_traversal_and_overwrites(spark, tmp_path):
    archive = make_df(spark, [("MOCK_DATA/../../x.csv", "id\n1")], SCHEMAS["csv_files"])
    landing = restore_landing(archive, str(tmp_path / "in box"))
    assert [path.parent.name for path in tmp_path.rglob("*.csv")] == ["in box"]
    assert values(landing.scan(spark), "file_name", "id") == [
        ("MOCK_DATA/../../x.csv", "1")
    ]
    with pytest.raises(FileExistsError):
        restore_landing(archive, landing.folder)


def test_header_drift(spark, tables_dir):
    expected = []
    for name, text in by_hand.read_archived_files(tables_dir).items():
        header, _ = by_hand.parse_csv(text)
        known_fields = [field for field in dict.fromkeys(header) if field in RAW_FIELDS]
        expected.append(
            {
                "file_name": name,
                "is_picked_up": name.startswith("MOCK_DATA") and name.endswith(".csv"),
                "header_columns": len(header),
                "missing": sorted(set(RAW_FIELDS) - set(header)),
                "unknown": sorted(set(header) - set(RAW_FIELDS)),
                "is_reordered": known_fields
                != sorted(known_fields, key=RAW_FIELDS.index),
            }
        )
    assert_same_rows(
        csv_header_drift(spark, tables_dir).toArrow().to_pylist(), expected
    )


def test_exported_csv_round_trips_through_both_readers(spark, tmp_path):
    rng = Random(3)
    rows = [tuple(random_cells(rng, 3)) for _ in range(500)]
    rows += [
        ("a\r\nb", "\r", "\t x \xa0"),
        ("#", "null", "\\N"),
        ("", "", ""),
        ('""', '"', "\0"),
    ]
    folder = str(tmp_path / "export")
    exported_df = export_csv(
        make_df(spark, rows, "a string, b string, c string"), folder
    )
    assert values(exported_df) == sorted(rows)
    assert values(Landing(folder, "*.csv", FIELDS).scan(spark), *FIELDS) == sorted(rows)

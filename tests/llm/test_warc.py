from __future__ import annotations

import base64
import hashlib
import struct
from datetime import UTC, datetime
from random import Random

import pytest
import zstandard
from pyspark.sql.functions import lit

from starloom.llm.warc import WarcArchive, write_warc
from tests.llm.corpus import random_text
from tests.support import make_df, values

SKIPPABLE_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"


def pages(spark, rows: list[tuple]):
    df = make_df(spark, rows, "page_id long, url string, html string")
    return df.withColumns(dict.fromkeys(["payload", "hash", "original"], lit("theirs")))


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, at_scale, tmp_path
):
    # Synthetic data: a page and a URL that contain WARC delimiters and headers.
    injected_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    injected_url = "a\r\nWARC-Type: revisit"
    large = "é" * 500
    small = "x" * 999
    huge = random_text(Random(0), 300_000)
    rows = [(None, "n", large), (1, "u", large), (2, None, large), (2, None, large)]
    rows += [
        (3, "u", small),
        (4, "u", small),
        (5, "", None),
        (6, injected_url, injected_html),
        (7, "é", huge),
    ]
    archive = write_warc(pages(spark, rows), f"{tmp_path}/a b")
    records = archive.records().orderBy("page_id").collect()

    assert [record.page_id for record in records] == [row[0] for row in rows]
    assert [record.record_type for record in records] == ["revisit"] * 2 + [
        "response"
    ] * 7
    assert {record.refers_to for record in records[:2]} == {records[2].record_id}
    assert [record.url for record in records[-3:]] == [
        "about:blank",
        "a%0D%0AWARC-Type:%20revisit",
        "é",
    ]
    for record, (_, _, html) in zip(records, rows):
        payload = (html or "").encode()
        assert record.payload == (None if record.refers_to else payload)
        assert (
            base64.b32decode(record.payload_digest[5:])
            == hashlib.sha1(payload).digest()
        )


def test_writes_dictionary_followed_by_one_zstd_frame_per_record(spark, tmp_path):
    rng = Random(1)
    boilerplate = random_text(rng, 300)
    rows = [
        (n, f"http://site.example/{n}", boilerplate + random_text(rng, 20))
        for n in range(300)
    ]
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    archive = write_warc(
        pages(spark, rows).repartition(2), str(tmp_path), captured_at=captured_at
    )

    entry = archive.index().where("page_id = 123").first()
    content = (tmp_path / entry.file).read_bytes()
    assert content.startswith(SKIPPABLE_FRAME_MAGIC)
    (length,) = struct.unpack("<I", content[4:8])
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + length])
    compressed = content[entry.offset : entry.offset + entry.length]
    assert (
        zstandard.get_frame_parameters(compressed).dict_id == dictionary.dict_id() != 0
    )
    record = zstandard.ZstdDecompressor(dictionary).decompress(compressed)
    assert (
        record.startswith(b"WARC/1.1\r\n")
        and b"WARC-Date: 2024-05-06T00:00:00Z" in record
    )
    assert record.endswith(rows[123][2].encode() + b"\r\n\r\n")
    assert len(compressed) < len(zstandard.compress(record)) / 2

    fetched = archive.fetch(archive.index().where("page_id % 100 = 7"))
    expected = [(n, rows[n][2].encode()) for n in (7, 107, 207)]
    assert values(fetched, "page_id", "payload") == expected


def test_reads_third_party_files_and_raises_on_truncated_record(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\n"
        b"WARC-Date: 2024-01-01T00:00:00Z\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    (tmp_path / "their +1.warc.zst").write_bytes(zstandard.compress(record) * 2)
    archive = WarcArchive(spark, str(tmp_path))
    assert (
        values(archive.records(), "record_type", "payload") == [("resource", b"hi")] * 2
    )
    (tmp_path / "cut.warc.zst").write_bytes(zstandard.compress(record[:-5]))
    with pytest.raises(Exception, match="is cut off"):
        archive.records().count()

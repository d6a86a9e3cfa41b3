from __future__ import annotations

import pytest
from pyspark.sql.functions import length

from starloom.llm.exact_dedup import find_exact_duplicates, md5_bytes
from tests.llm.corpus import documents
from tests.support import values

LONG_TEXT = "word " * 400_000


@pytest.mark.parametrize("content_hash", [md5_bytes, length], ids=["real", "colliding"])
def test_only_byte_identical_texts_are_duplicates(spark, at_scale, content_hash):
    rows = [
        (1, "ab"),
        (2, "AB"),
        (3, "ab"),
        (4, None),
        (5, ""),
        (6, "ab "),
        (7, LONG_TEXT + "x"),
    ]
    rows += [
        (8, LONG_TEXT + "y"),
        (9, LONG_TEXT + "x"),
        (1, "ab"),
        (None, "ab"),
        (None, "alone"),
    ]
    actual = find_exact_duplicates(documents(spark, rows), content_hash=content_hash)
    assert actual.columns == ["doc_id", "keep_id", "group_size", "kept"]
    assert values(actual) == [
        (None, None, 1, True),
        (None, 1, 4, False),
        (1, 1, 4, True),
        (1, 1, 4, True),
        (2, 2, 1, True),
        (3, 1, 4, False),
        (4, 4, 2, True),
        (5, 4, 2, False),
        (6, 6, 1, True),
        (7, 7, 2, True),
        (8, 8, 1, True),
        (9, 7, 2, False),
    ]


def test_keeps_largest_id_for_hot_key_and_preserves_passthrough_columns(
    spark, at_scale
):
    docs = documents(
        spark, [(n, "hot" if n % 3 == 0 else str(n), f"s{n}") for n in range(900)]
    )
    actual = find_exact_duplicates(docs, "largest", carry=["source", "kept"])
    assert values(actual, "doc_id", "source", "keep_id", "kept") == [
        (n, f"s{n}", 897 if n % 3 == 0 else n, n % 3 != 0 or n == 897)
        for n in range(900)
    ]

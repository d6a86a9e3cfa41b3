from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from starloom.llm.line_dedup import build_line_index, drop_repeated_lines
from starloom.llm.perfect_hash import PerfectHash
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import values


def key_of(line: str) -> str:
    return line.encode().strip().lower().decode()


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    doc_ids_by_key, cleaned = defaultdict(list), []
    for doc_id, text in rows:
        for key in set(map(key_of, (text or "").split("\n"))):
            doc_ids_by_key[key].append(doc_id)

    def should_keep(key: str, doc_id: int | None) -> bool:
        return (
            len(key) < 20
            or len({*doc_ids_by_key[key]}) < 3
            or doc_ids_by_key[key][-1] == doc_id
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [line for line in lines if should_keep(key_of(line), doc_id)]
        cleaned.append(
            (
                doc_id,
                "\n".join(retained),
                len(lines),
                len(lines) - len(retained),
                "theirs",
            )
        )
    return cleaned


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.column_stack(np.divmod(np.arange(size, dtype=np.uint64), 7))
    table = PerfectHash.of(keys)
    assert sorted(table.slots(keys)) == list(range(size))
    assert table.offsets[-1] <= 3.5 * size + 64


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.ones((2, 2), np.uint64))


def test_both_lookup_strategies_match_reference(spark, at_scale, tmp_path):
    rng = Random(1)
    hot_line = "Subscribe to our newsletter"
    pool = [random_text(rng, 4) for _ in range(500)]
    pool += [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        f" \t{hot_line.upper()}\r",
        f"\xa0{hot_line}",
        "",
    ] * 2
    texts = ["\n".join([hot_line, *rng.choices(pool, k=4)]) for _ in range(300)]
    texts += [
        hot_line,
        "only twice in one document\n" * 5,
        "\n".join(rng.choices(pool, k=50_000)),
    ]
    rows = [
        (None, hot_line),
        *enumerate(EDGE_CASE_TEXTS + texts),
        *[(999, f"{hot_line}\n{hot_line}")] * 2,
    ]
    docs = documents(spark, rows)
    index = build_line_index(docs, str(tmp_path), keys_per_shard=20)
    assert len(index.sizes) > 20

    for memory_bytes in (index.memory_bytes, 0):
        cleaned = drop_repeated_lines(
            docs, index=replace(index, memory_bytes=memory_bytes)
        )
        assert cleaned.columns == docs.columns
        assert values(
            cleaned, "doc_id", "text", "n_lines", "n_dropped", "row"
        ) == reference_line_dedup(rows)


def test_duplicate_rows_count_as_one_document(spark):
    line = "a line that only two documents have"
    docs = documents(spark, [(1, line), (1, line), (1, f"{line}\nand more"), (2, line)])
    assert values(drop_repeated_lines(docs), "n_dropped") == [0] * 4


def test_avoids_shuffle_when_index_fits_in_worker_memory(spark):
    cleaned = drop_repeated_lines(documents(spark, [(1, "a line that is long enough")]))
    assert "Exchange" not in cleaned._jdf.queryExecution().executedPlan().toString()

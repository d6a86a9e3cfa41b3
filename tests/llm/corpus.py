"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    row id hash content version bucket cell sketch size copies words turn origin key count weight
    kept keep_id n_lines n_dropped dropped ids decoded restored toxic score perplexity _salt col
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "Ünïcödé ΟΔΥΣΣΕΥΣ İstanbul e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a 漢字 🐾🐾",
    "nul\0byte \x1c\x85\xa0 　 spaces\v\f ﻿�",
    "it's <|endoftext|> </s> <unk> <0x41> ▁marked▁▁ 3.14159",
    " " * 70 + "x" * 300,
]

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def random_text(rng: Random, num_words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(num_words))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of (doc_id, text[, source]) rows, plus columns to test name collisions."""
    return make_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs"))
    )


def documents_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def brute_force_clusters(ids: list[int], are_linked) -> list[tuple]:
    """Compare all pairs and return (id, minimum id in its connected component, degree) per node."""
    neighbors = {a: [b for b in ids if a != b and are_linked(a, b)] for a in ids}
    component_ids = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbors[node]
    return [(node, component_ids[node], len(neighbors[node])) for node in sorted(ids)]


@cache
def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}


def expected_clusters(texts: list[str | None]) -> list[tuple]:
    def are_linked(a: int, b: int) -> bool:
        left = shingles(texts[a])
        right = shingles(texts[b])
        overlap = len(left & right)
        return 5 * overlap >= 4 * (len(left) + len(right) - overlap)

    return brute_force_clusters(list(range(len(texts))), are_linked)


def mutate_text(rng: Random, text: str, num_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = random_text(rng, 1)
    return " ".join(words)

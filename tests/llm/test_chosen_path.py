from __future__ import annotations

from random import Random
from unittest import mock

import pytest

from starloom.llm import links
from starloom.llm.chosen_path import ChosenPathJoin
from tests.llm.corpus import (
    documents,
    expected_clusters,
    mutate_text,
    documents_from_texts,
    random_text,
)
from tests.support import values


def test_clusters_match_brute_force(spark, at_scale, monkeypatch):
    """Use small buckets and blocks to exercise every splitting strategy."""
    rng = Random(4)
    base, template, long_text, chain_text = (
        random_text(rng, n) for n in (120, 45, 30_000, 400)
    )
    texts = [
        None,
        "",
        " \n",
        "two words",
        "Two\tWORDS",
        "two words more",
        "a " * 9,
        "a " * 30,
    ]
    texts += [
        long_text,
        long_text + " tail",
        long_text[: len(long_text) // 2] + random_text(rng, 15_000),
    ]
    texts += [base] * 20 + [
        mutate_text(rng, base, rng.randint(1, 4)) for _ in range(150)
    ]
    texts += [f"{template} {random_text(rng, 15)}" for _ in range(200)]
    texts += [" ".join(chain_text.split()[n : n + 100]) for n in range(0, 300, 8)]
    rng.shuffle(texts)

    monkeypatch.setattr(links, "BLOCK_ROWS", 40)
    join = ChosenPathJoin(brute_force_rows=4, task_rows=100)
    with mock.patch.object(
        ChosenPathJoin, "_descend", autospec=True, side_effect=ChosenPathJoin._descend
    ) as descend_spy:
        actual = values(
            join.classes(documents_from_texts(spark, texts)),
            "doc_id",
            "class_id",
            "n_links",
        )
    assert actual == expected_clusters(texts)
    assert descend_spy.call_count > 1, "deep paths must get further runs"


def test_links_pairs_at_threshold_but_not_below(spark):
    rng, texts = Random(5), []
    for prefix_length in [44] * 1000 + [43] * 200:
        text = random_text(rng, 54)
        texts += [text, " ".join(text.split()[:prefix_length])]
    actual = values(
        ChosenPathJoin().classes(documents_from_texts(spark, texts)),
        "doc_id",
        "n_links",
    )
    assert sum(n_links for _, n_links in actual[:2000]) >= 0.998 * 2000
    assert not any(n_links for _, n_links in actual[2000:])


def test_drop_duplicates_keeps_one_row_per_cluster_with_all_columns(spark):
    text = random_text(Random(6), 80)
    rows = [
        (5, text),
        (2, text + " end"),
        (2, text + " end"),
        (7, "x"),
        (7, "y"),
        (None, text),
    ]
    docs = documents(spark, [*rows, (9, None), (8, "")])
    deduplicated = ChosenPathJoin().drop_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    actual = values(deduplicated)
    assert [row[0] for row in actual] == [None, 2, 7, 8] and set(actual) < set(
        values(docs)
    )


def test_deduplicates_sparse_cluster_without_counting_links(spark, monkeypatch):
    rng = Random(7)
    base = random_text(rng, 120)
    texts = [mutate_text(rng, base, rng.randint(0, 5)) for _ in range(150)]
    monkeypatch.setattr(links, "BLOCK_ROWS", 20)
    monkeypatch.setattr(links, "SEED_ROWS", 5)
    retained_ids = values(
        ChosenPathJoin().drop_duplicates(documents_from_texts(spark, texts)), "doc_id"
    )
    assert retained_ids == sorted({min_id for _, min_id, _ in expected_clusters(texts)})


def test_runs_needed_increases_with_depth_and_recall():
    default_join = ChosenPathJoin()
    assert (
        default_join.runs_needed(2)
        < default_join.runs_needed(6)
        < default_join.runs_needed(20)
    )
    assert ChosenPathJoin(recall=0.9).runs_needed(6) < default_join.runs_needed(6)
    assert ChosenPathJoin(threshold=1).runs_needed(6) == 1
    with pytest.raises(ValueError):
        ChosenPathJoin(recall=1)

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import when

from starloom.llm.mixing import mix_sources
from starloom.llm.queries import build_training_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import values


def expected_mix_targets(sizes: dict) -> dict:
    """Allocate the budget by weight, redistributing excess until no source exceeds two epochs."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {name: weights[name] for name in names if name not in capped}
        shares = {
            name: budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in uncapped if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_sources_reach_targets_with_full_epochs_plus_sample(spark, at_scale):
    rng = Random(1)
    counts = {
        "hot": 400,
        "B": 150,
        "a": 3,
        "é": 60,
        "🐾": 25,
        "￿": 90,
        "": 40,
        None: 70,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, random_text(rng, rng.randrange(30)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(1000 + n, text, "hot") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2000, None, "wordless"),
        (2001, random_text(rng, 3000), "one long"),
        (None, "x", "a"),
    ]
    docs = documents(spark, rows)
    mix = build_training_mix(docs)
    report = mix.report().collect()

    sizes = {doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows}
    assert {row.doc_id: row.size for row in report} == sizes
    by_source = defaultdict(list)
    for row in report:
        by_source[row.source].append(row)
    totals = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in expected_mix_targets(totals).items():
        group, epochs = by_source[source], target // max(totals[source], 1)
        assert {row.source_size for row in group} == {totals[source]}
        assert group[0].target == pytest.approx(target)
        assert {row.copies for row in group} <= {epochs, min(epochs + 1, 2)}
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )

    mixed = mix.documents()
    assert mixed.dtypes == docs.dtypes
    assert Counter(values(mixed, "doc_id")) == Counter(
        {row.doc_id: row.copies for row in report}
    )
    plan = mixed._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
    assert set(build_training_mix(docs.repartition(5)).report().collect()) == set(
        report
    )


def test_samples_by_quality_and_excludes_unlisted_sources(spark):
    rows = [(n, "word", "web") for n in range(4000)] + [
        (-1, "word", "other"),
        (-2, "word", None),
    ]
    mix = mix_sources(
        documents(spark, rows),
        {"web": 1},
        budget_share=0.1,
        quality=lambda words, row: when(row["doc_id"] % 2 == 0, 4.0).otherwise(1.0),
    )
    sampled_ids = values(mix.documents(), "doc_id")
    assert len(sampled_ids) == 400 and min(sampled_ids) >= 0
    assert 0.72 < sum(doc_id % 2 == 0 for doc_id in sampled_ids) / 400 < 0.86


def test_duplicate_rows_are_all_counted_and_sampled_together(spark):
    report = build_training_mix(
        documents(spark, [(n, "a b", "s") for n in range(20)] * 2)
    ).report()
    actual = values(report, "doc_id", "source_size", "taken")
    assert actual[::2] == actual[1::2] and {row[1] for row in actual} == {80}
    assert sum(row[2] for row in actual) == 120

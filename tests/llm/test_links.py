from __future__ import annotations

from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit

from starloom.llm import links
from starloom.llm.cross_polytope import CosineSimilarity
from starloom.llm.shingles import JaccardSimilarity
from tests.llm.corpus import expected_clusters, mutate_text, random_text
from tests.support import make_df, values


def assert_core_is_linked(similarity: links.Similarity, contents: pa.Array) -> None:
    centre_similarity = similarity.to_centre(contents, similarity.centre(contents))
    core = np.flatnonzero(centre_similarity >= similarity.halfway() + links.CORE_MARGIN)
    assert (
        similarity.are_linked(contents, core, core) | np.eye(len(core), dtype=bool)
    ).all()


@given(st.lists(st.sets(st.integers(0, 19), max_size=4), min_size=1), st.floats(0.5, 1))
@settings(deadline=None)
def test_core_texts_form_a_clique(omissions, threshold):
    texts = [
        " ".join(str(word) for word in range(20) if word not in omitted)
        for omitted in omissions
    ]
    assert_core_is_linked(JaccardSimilarity(threshold, 1), pa.array([*texts, ""]))


@given(
    st.lists(st.lists(st.floats(-1, 4), min_size=2, max_size=3), min_size=1),
    st.floats(0.5, 1),
)
@settings(deadline=None)
def test_core_vectors_form_a_clique(vectors, threshold):
    assert_core_is_linked(CosineSimilarity(threshold), pa.array(vectors))


@pytest.mark.parametrize(("count_links", "changes"), [(True, 1), (False, 2)])
def test_core_blocks_skip_pairwise_comparison(spark, monkeypatch, count_links, changes):
    """With one edit each, the texts form a clique. With up to two, only a connected component."""
    rng = Random(1)
    base = random_text(rng, 150)
    texts = [base] * 3 + [
        mutate_text(rng, base, rng.randint(1, changes)) for _ in range(200)
    ]
    df = make_df(spark, list(enumerate(texts)), "id long, content string")
    with_sizes = df.withColumn("bytes", length("content"))
    items = links.DeduplicatedItems.of(
        with_sizes, lambda contents: [contents, contents], "binary"
    )
    cells = items.distinct.select(lit(0).cast("long").alias("cell"), "id")

    monkeypatch.setattr(links, "BLOCK_ROWS", 10)
    monkeypatch.setattr(links, "SEED_ROWS", 20)
    with mock.patch.object(
        links, "_compared", side_effect=links._compared
    ) as compare_spy:
        actual = items.classes(cells, JaccardSimilarity(0.8, 5), count_links)
    columns = ["id", "class_id", "n_links"] if count_links else ["id", "class_id"]
    assert sorted(actual.columns) == sorted(columns)
    assert values(actual, *columns) == [
        row[: len(columns)] for row in expected_clusters(texts)
    ]
    assert compare_spy.call_args.args[0].isEmpty()

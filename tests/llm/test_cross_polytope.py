from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starloom.llm import links
from starloom.llm.cross_polytope import CrossPolytopeJoin, rotate
from tests.llm.corpus import CONFLICTING_COLUMNS, brute_force_clusters
from tests.support import make_df, values


def embeddings(spark, rows: list[tuple]):
    df = make_df(spark, rows, "vec_id long, embedding array<double>")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))


def random_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= unit * (unit @ orthogonal)
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_rotation_preserves_inner_products():
    vectors = np.random.default_rng(0).standard_normal((5, 100))
    rotated = rotate(vectors, (1, 2))
    assert rotated @ rotated.T == pytest.approx(vectors @ vectors.T, abs=1e-3)


def test_components_match_brute_force(spark, at_scale, monkeypatch):
    rng = np.random.default_rng(1)
    centre = rng.standard_normal(64)
    chain = [rng.standard_normal(64)]
    for _ in range(30):
        chain.append(random_vector_at_cosine(rng, chain[-1], 0.97))
    cluster = [
        random_vector_at_cosine(rng, centre, rng.uniform(0.96, 1)) for _ in range(150)
    ]
    low_dim = [
        np.array(v)
        for v in ([1.0], [2.0], [-1.0], [1.0, 0.0], [1.0, 0.1], [1.0, 0.0, 0.0])
    ]
    valid = [
        *chain,
        *cluster,
        *[centre] * 9,
        -centre,
        *low_dim,
        *rng.standard_normal((100, 64)),
    ]
    unit_vectors = [vector / np.linalg.norm(vector) for vector in valid]
    scaled = [
        (vector * 10.0 ** rng.choice([-200, 0, 200])).tolist() for vector in valid
    ]
    invalid = [None, [], [0.0] * 64, [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2

    def are_linked(a: int, b: int) -> bool:
        comparable = max(a, b) < len(unit_vectors) and len(unit_vectors[a]) == len(
            unit_vectors[b]
        )
        return comparable and unit_vectors[a] @ unit_vectors[b] >= 0.95

    monkeypatch.setattr(links, "BLOCK_ROWS", 40)
    rows = [*enumerate(scaled + invalid), (0, scaled[0]), (None, scaled[0])]
    actual = CrossPolytopeJoin(task_rows=50).components(embeddings(spark, rows))
    expected = brute_force_clusters(list(range(len(scaled + invalid))), are_linked)
    assert values(actual) == [
        (n, count, min_id, n == min_id) for n, min_id, count in expected
    ]


def test_links_pairs_at_threshold_but_not_below(spark):
    rng, vectors = np.random.default_rng(2), []
    for cosine in [0.95 + 1e-9] * 2000 + [0.95 - 1e-9] * 200:
        base = rng.standard_normal(48)
        vectors += [base.tolist(), random_vector_at_cosine(rng, base, cosine).tolist()]
    actual = CrossPolytopeJoin().components(embeddings(spark, [*enumerate(vectors)]))
    counts = [count for _, count in values(actual, "vec_id", "n_links")]
    assert sum(counts[:4000]) >= 0.997 * 4000 and not any(counts[4000:])

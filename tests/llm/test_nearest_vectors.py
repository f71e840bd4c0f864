"""Nearest vectors against all cosines in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from barlens.llm import nearest_vectors as NV


def brute_force(vectors, queries, k):
    out = {}
    for q in queries:
        a = vectors[q]
        near = sorted((-float(np.dot(a, b) / (np.sqrt(np.dot(a, a)) * np.sqrt(np.dot(b, b)))), i) for i, b in vectors.items() if i != q)
        out[q] = [(i, -s) for s, i in near[:k]]
    return out


@pytest.mark.parametrize("width", [3, 64])
def test_neighbours_equal_all_pairs(spark, monkeypatch, width):
    monkeypatch.setattr(NV, "QUERY_BLOCK", 16)
    monkeypatch.setattr(NV, "CANDIDATE_BLOCK", 100)
    rng = np.random.default_rng(width)
    vectors = {i: rng.normal(size=width).astype(np.float32).astype(float) for i in range(600)}
    rows = [(i, v.tolist(), "x", "y") for i, v in vectors.items()]
    bad = [(900, None), (901, []), (902, [0.0] * width), (950, [float("nan")] * width), (904, [None] * width), (905, [float("inf")] * width), (906, [1.0] * (width + 1))]
    df = spark.createDataFrame(rows + [(i, v, "x", "y") for i, v in bad], "vec_id long, vector array<float>, row string, width string")
    got: dict = {}
    for r in sorted(NV.nearest_vectors(df.where("vec_id % 50 = 0"), df).collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    want = brute_force(vectors, range(0, 600, 50), 5)
    assert set(got) == set(want)
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        assert np.allclose([s for _, s in got[q]], [s for _, s in want[q]], rtol=1e-12)


def test_ties_go_to_the_smaller_id_and_few_candidates_are_all_returned(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(30)], "vec_id long, vector array<double>")
    got = sorted(NV.nearest_vectors(same.where("vec_id = 3"), same).collect(), key=lambda r: r.rank)
    assert [r.vec_id for r in got] == [0, 1, 2, 4, 5]
    few = same.where("vec_id < 3")
    assert NV.nearest_vectors(few.where("vec_id = 0"), few).count() == 2
    assert NV.nearest_vectors(few.limit(0), few).count() == 0
    assert NV.nearest_vectors(few, few.limit(0)).count() == 0

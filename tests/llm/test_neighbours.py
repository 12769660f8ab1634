"""Nearest vectors against all inner products."""

from __future__ import annotations

import numpy as np

from dimflow.llm import neighbours


def brute_force(vectors: dict[int, np.ndarray], asked: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    return {q: sorted(((v, float(vectors[q] @ x)) for v, x in vectors.items() if v != q),
                      key=lambda found: (-found[1], found[0]))[:k] for q in asked}


def test_recall_order_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    points = (centres[rng.integers(0, 40, 4000)] + 0.5 * rng.normal(size=(4000, 16))).astype(np.float32)
    points[1000:2000] = points[0]  # a vector that a quarter of all rows hold
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0, 2.0]), (9005, []),
           (9006, [None] * 16), (None, [1.0] * 16), (9007, [float("inf")] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.filter("vec_id % 50 = 0 or vec_id > 9000"), k=10, search_lists=12)
    got: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    wide = {k: p.astype(float) for k, p in enumerate(points)}
    want = brute_force(wide, [k for k in range(4000) if k % 50 == 0], 10)
    assert set(got) == set(want)
    hits = 0
    for q, near in got.items():
        assert [rank for rank, _, _ in near] == list(range(1, 11))
        assert near == sorted(near, key=lambda n: (-n[2], n[1]))
        assert all(abs(score - wide[q] @ wide[v]) < 1e-9 for _, v, score in near)
        hits += len({v for _, v, _ in near} & {v for v, _ in want[q]})
    assert hits / (10 * len(want)) >= 0.9
    assert [v for _, v, _ in got[0]] == [v for v, _ in want[0]]  # ties go to the smaller id


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 1.0])], "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors, k=5).orderBy("query_id", "rank").collect()
    assert [(r[0], r[1], r[2]) for r in found] == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 2), (3, 2, 1)]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_searches_as_many_lists_as_the_vectors_need(spark):
    """Vectors without clusters have neighbours in many lists."""
    points = np.random.default_rng(8).normal(size=(12_000, 32)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1)[:, None]
    vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.filter("vec_id % 100 = 0"), k=10, search_lists=3).collect()
    want = brute_force({k: p.astype(float) for k, p in enumerate(points)}, list(range(0, 12_000, 100)), 10)
    hits = sum(r["vec_id"] in {v for v, _ in want[r["query_id"]]} for r in found)
    assert hits / (10 * len(want)) >= 0.9

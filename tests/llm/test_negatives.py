"""Hard negatives against a search of all pairs in whole numbers."""

from __future__ import annotations

import math

import numpy as np

from dimflow.llm import jobs, negatives


def brute_force(rows: list[tuple]) -> list[tuple]:
    good = [(i, (y + 1) % 10 if i % 7 == 0 else y, [math.floor(256 * x) for x in v]) for i, v, y in rows
            if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, label, v in good:
        if i % 100:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other == label) for j, other, w in good if j != i)
        for minus, positive, _ in [s for s in scored if s[2]][:5]:
            hard = [(j, -s) for s, j, same in scored if not same and 80 * -minus <= 100 * -s <= 100 * -minus][:5]
            found += [(i, positive, k + 1, j, -minus, s) for k, (j, s) in enumerate(hard)]
    return sorted(found)


def write(spark, folder, rows: list[tuple]) -> str:
    (spark.createDataFrame([(*r, r[0]) for r in rows], "vec_id long, embedding array<float>, label int, cluster long")
     .repartition(5).write.parquet(str(folder / "embeddings.parquet")))
    return str(folder)


def rows(n: int, dims: int = 8) -> list[tuple]:
    """Vectors in groups of similar ones, a third of all equal, and some that take no part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, dims))
    out = []
    for k in range(n):
        v = centres[k % 12] + rng.normal(size=dims) * 0.4
        v = centres[0] if k % 3 == 0 else v / np.linalg.norm(v)
        out.append((k, np.round(v, 2).astype(np.float32).tolist(), int(rng.integers(4))))
    return out + [(n, None, 1), (n + 1, out[0][1], None), (n + 2, [*out[0][1][1:], None], 1), (n + 3, [0.0] * dims, 2),
                  (n + 4, [*out[0][1][1:], float("nan")], 1), (n + 5, [*out[0][1][1:], float("inf")], 1)]


def test_query_equals_brute_force(spark, tmp_path):
    own = rows(1995)
    got = sorted(tuple(r) for r in jobs.mine_hard_negatives(spark, write(spark, tmp_path, own)).collect())
    assert got == brute_force(own) and len(got) > 100


def test_small_blocks_and_parts(spark, tmp_path, monkeypatch):
    own = rows(1195)
    for name, value in {"BLOCK_VALUES": 200, "CLUSTER_SIZE": 3, "SCORES_AT_ONCE": 64}.items():
        monkeypatch.setattr(negatives, name, value)
    got = sorted(tuple(r) for r in jobs.mine_hard_negatives(spark, write(spark, tmp_path, own)).collect())
    assert got == brute_force(own)


def test_empty_table_repeated_ids_and_lengths(spark):
    kind = "vec_id long, label int, embedding array<double>"
    assert negatives.mine(*[spark.createDataFrame([], kind)] * 2).count() == 0
    table = spark.createDataFrame([(0, 1, [2.0]), (0, 1, [2.0]), (1, 1, [3.0, 9.0]), (2, 2, [3.0]), (3, 2, [1.0]), (4, 2, [])], kind)
    assert [tuple(r) for r in negatives.mine(table, table.filter("vec_id = 0")).collect()] == [(0, 1, 1, 2, 6.0, 6.0)]


def test_members_stop_before_the_end_of_the_list():
    rng = np.random.default_rng(2)
    centre = rng.normal(size=16)
    near, far = (np.round(100 * (centre * s + rng.normal(size=(5000, 16)) * 0.1)) for s in (1, -1))
    order, bound = negatives.sorted_by_bound(np.concatenate((near, far)), near[:50])
    scores = near[:50] @ np.concatenate((near, far))[order].T
    assert (scores <= bound * np.linalg.norm(near[:50], axis=1)[:, None]).all()
    fifth = np.sort(scores, axis=1)[:, -5]
    assert ((bound * np.linalg.norm(near[:50], axis=1)[:, None] >= fifth[:, None]).sum(axis=1) < 5001).all()

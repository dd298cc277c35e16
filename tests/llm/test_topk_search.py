"""List aggregation against a full comparison of all pairs."""

import random

import numpy as np

from ledgerlens.llm import topk_search as topk


def test_against_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(40)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [0.5] * 3)]
    df = topk.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    queries = df.where("vec_id % 10 = 0")
    found = {}
    for r in topk.nearest(queries, df, k=5, block_rows=70).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    vectors = {r.vec_id: r.v for r in df.collect()}
    assert 900 not in vectors and 901 not in vectors and 902 not in vectors
    for q in (i for i in vectors if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items()
                        if i != q and len(v) == len(vectors[q]))[:5]
        assert found.get(q, []) == [(i, -s) for s, i in scores]


def test_bounds_keep_the_best():
    rng = np.random.default_rng(1)
    parts = np.floor(rng.normal(0, 50, (4, 5000)) + rng.normal(0, 80, 5000))
    best = np.argsort(-parts.sum(axis=0))[:5]
    left = topk.best_by_lists(parts, 5)
    assert set(best) <= set(left) and len(left) < 5000


def test_empty_and_few(spark):
    df = spark.createDataFrame([(50, [1.0, 2.0]), (51, [1.0, 1.0])], "vec_id long, embedding array<float>")
    v = topk.whole_numbers(df)
    assert len(topk.nearest(v, v).collect()) == 2
    assert topk.nearest(v.limit(0), v).count() == 0

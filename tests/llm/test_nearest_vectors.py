"""Nearest vectors against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from regsnap.llm import nearest_vectors


def brute(rows, k):
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    ids, x = np.array([i for i, _ in good]), np.stack([v for _, v in good])
    out = {}
    for i, q in good:
        if i % 5 == 0:
            score = (x * q).sum(axis=1)
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def search(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_vectors.nearest(table, F.col("vec_id") % 5 == 0, **options).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    return got


def test_ties_odd_vectors_and_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "CHUNK", 40)
    monkeypatch.setattr(nearest_vectors, "BLOCK", 10)
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(200)]
    rows += [(i, rows[3][1]) for i in range(200, 300)]
    rows += [(300, None), (305, [0.0] * 8), (310, [float("nan")] * 8), (315, [None] * 8), (320, [float("inf")] * 8)]
    got, want = search(spark, rows, k=7, visit_share=1.0), brute(rows, 7)
    assert got.keys() == want.keys()
    for query, near in want.items():
        assert [i for i, _ in near] == [i for i, _ in got[query]]
        assert np.allclose([s for _, s in near], [s for _, s in got[query]], rtol=1e-14)


@pytest.mark.parametrize("n", [0, 1, 6])
def test_few_vectors(spark, n):
    rows = [(i, [1.0, float(i)]) for i in range(n)]
    got = search(spark, rows)
    assert {q: len(near) for q, near in got.items()} == ({q: n - 1 for q in range(0, n, 5)} if n > 1 else {})


def test_recall_on_stored_vectors(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").select("vec_id", "embedding")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    got, want = search(spark, rows), brute(rows, 20)
    shared = sum(len({i for i, _ in got[q]} & {i for i, _ in near}) for q, near in want.items())
    assert shared / sum(map(len, want.values())) >= 0.9

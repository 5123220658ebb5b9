"""Vector search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from fieldflow.llm.vector_search import fit_centroids, search, share_to_visit, visit_cells

SCHEMA = "vec_id long, embedding array<float>, score int"


def brute(x, query, k):
    distance = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
    order = [int(i) for i in np.lexsort((np.arange(len(x)), distance)) if i != query]
    return [(i, distance[i]) for i in order[:k]]


def by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_finds_nearly_all_neighbours_and_ranks_them_exactly(spark):
    x = np.random.default_rng(7).normal(size=(1500, 16)).astype(np.float32).astype(float)
    x[200:500] = x[100]  # a third of the rest are copies: ties go to the smaller id
    vectors = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(x)], SCHEMA).repartition(4)
    expected = {q: brute(x, q, 10) for q in range(0, 1500, 100)}
    exact = by_query(search(vectors, F.col("vec_id") % 100 == 0, share=1.0).collect())
    assert {q: [v for v, _ in r] for q, r in exact.items()} == {q: [v for v, _ in r] for q, r in expected.items()}
    assert all(np.allclose([s for _, s in exact[q]], [s for _, s in expected[q]], rtol=1e-12, atol=0) for q in expected)
    usual = by_query(search(vectors, F.col("vec_id") % 100 == 0).collect())
    assert np.mean([len({v for v, _ in usual[q]} & {v for v, _ in expected[q]}) / 10 for q in expected]) >= 0.9


def test_clustered_vectors_need_few_cells(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(60, 16))[rng.integers(0, 60, 6000)] * 5 + rng.normal(size=(6000, 16)) * 0.3).astype(np.float32).astype(float)
    share = share_to_visit(x, 8, fit_centroids(x[:, :8], 16), fit_centroids(x[:, 8:], 16), 10, 0.97)
    assert share < 0.1
    vectors = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(x)], SCHEMA).repartition(4)
    found = by_query(search(vectors, F.col("vec_id") % 100 == 0, share=share).collect())
    assert np.mean([len({v for v, _ in found[q]} & {v for v, _ in brute(x, q, 10)}) / 10 for q in range(0, 6000, 100)]) >= 0.9


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [0.0, 0.0], 1), (2, None, 1), (3, [1.0, None], 1), (4, [float("nan"), 1.0], 1), (5, [float("inf"), 1.0], 1),
            (6, [1.0, 1.0], 1), (7, [], 1), (8, [1.0, 2.0, 3.0], 1), (None, [1.0, 0.0], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in search(vectors, F.col("vec_id") % 100 == 0).collect()] == [(0, 1, 6, 1.0)]
    assert search(vectors.limit(0), F.lit(True)).count() == 0


def test_cells_come_by_summed_distance():
    left, right = np.array([3.0, 1.0]), np.array([0.5, 2.5])
    assert visit_cells(left, right, np.array([1, 1, 1, 1]), 4) == [2, 0, 3, 1] or visit_cells(left, right, np.ones(4, int), 4) == [2, 3, 0, 1]

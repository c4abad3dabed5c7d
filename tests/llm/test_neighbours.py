"""Neighbours against exact search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from mapframes.llm.neighbours import embedding_neighbours, nearest_neighbours


def test_recall_against_exact_search(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=np.float64)
    got = {}
    for r in embedding_neighbours(spark, small).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query in ids[ids % 20 == 0]:
        scores = points @ points[ids == query][0]
        scores[ids == query] = -np.inf
        best = set(ids[np.lexsort((ids, -scores))[:20]])
        hits += len(best & {v for v, _ in got[query]})
        assert len(got[query]) == 20 and [s for _, s in got[query]] == sorted((s for _, s in got[query]), reverse=True)
    assert hits >= 0.9 * 20 * len(got)


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(9)] + [(20, [5.0, 1.0]), (21, None), (22, []), (23, [0.0, 0.0]), (24, [nan, 1.0]), (25, [inf, 1.0]),
                                                  (26, [None, 1.0]), (27, [1.0]), (None, [1.0, 1.0]), (3, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours(table, F.col("vec_id").isin(0, 21, 27), k=4, block_rows=3).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 20, 5.0), (0, 2, 1, 1.0), (0, 3, 2, 1.0), (0, 4, 3, 1.0)]


def test_small_tables_give_all_neighbours(spark):
    points = np.random.default_rng(4).normal(size=(25, 16))
    points /= np.linalg.norm(points, axis=1)[:, None]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.lit(True), k=20).groupBy("query_id").count().collect()
    assert len(got) == 25 and {r["count"] for r in got} == {20}

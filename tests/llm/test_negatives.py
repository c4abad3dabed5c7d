"""Hard negatives against scoring all rows for every anchor."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mapframes.llm.negatives import BoxTree, hard_negatives

COLUMNS = "vec_id long, label int, embedding array<double>"


def plain_negatives(rows, is_anchor, least_percent=80, k=5):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    out = []
    for anchor, label, query in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(query))
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            near = [(i, -s) for s, i, other in scored if other != label and least_percent * -p <= 100 * -s <= 100 * -p]
            out += [(anchor, positive, n + 1, i, -p, s) for n, (i, s) in enumerate(near[:k])]
    return sorted(out)


@pytest.mark.parametrize("labels, spread", [(3, 0.3), (40, 0.05), (1, 0.2)])
def test_equal_to_a_plain_search(spark, labels, spread):
    pick = np.random.default_rng(labels)
    centres = pick.normal(size=(6, 8))
    rows = [(i, int(pick.integers(labels)), (centres[pick.integers(6)] + spread * pick.normal(size=8)).round(1).tolist()) for i in range(700)]
    got = hard_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 20 == 0, block_rows=150).collect()
    assert sorted(tuple(r) for r in got) == plain_negatives(rows, lambda i: i % 20 == 0)


def test_boxes_are_left_out():
    pick = np.random.default_rng(0)
    points = np.concatenate([pick.integers(0, 20, (500, 4)) + shift for shift in (0, 500, 1000)])
    tree = BoxTree(np.arange(1500), np.zeros(1500, np.int64), points)
    leaves = []
    whole = tree.points
    tree.points = type("Rows", (), {"__getitem__": lambda self, some: leaves.append(some) or whole[some]})()
    query = np.array([1, 1, 1, 1])
    [(ids, scores)] = tree.best(query, -1, 0, True, [(1900, 2100)], 5)
    inside = sorted((-s, i) for i, s in enumerate((points @ query).tolist()) if 1900 <= s <= 2100)[:5]
    assert list(zip((-scores).tolist(), ids.tolist())) == inside
    assert 0 < len(leaves) <= 10 < math.ceil(1500 / tree.leaf)


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (5, 2, [1.0, 0.5]), (4, 2, [1.0, 0.0]), (6, 3, [0.5, 0.0]), (7, 2, [1.5, 0.0]),
            (8, None, [1.0, 0.0]), (9, 2, None), (10, 2, [nan, 1.0]), (11, 2, [inf, 1.0]), (12, 2, [None, 1.0]), (13, 2, [1.0]), (None, 2, [1.0, 1.0]),
            (14, 1, [])]
    table = spark.createDataFrame([(*r, 9) for r in rows], COLUMNS + ", rank int")
    got = hard_negatives(table, F.col("vec_id").isin(0, 8, 9, 14)).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 4, 65536, 65536), (0, 1, 2, 5, 65536, 65536)]
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    with pytest.raises(ValueError, match="64 bits"):
        hard_negatives(spark.createDataFrame([(1, 1, [1e12])], COLUMNS), F.lit(True))

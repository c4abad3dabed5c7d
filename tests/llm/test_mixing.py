"""Targets by repeated resharing, and words taken near them."""

from __future__ import annotations

import random

import pytest

from mapframes.llm.mixing import mix_documents


def _targets(sizes):
    """Share by weight; cut off what is above the limit and share it again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while left > 1e-9 and free:
        unit = left / sum(weight[s] for s in free)
        left = 0.0
        for s in list(free):
            target[s] += unit * weight[s]
            if target[s] >= 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                free.remove(s)
    return target


def test_sources_meet_their_targets(spark):
    rng = random.Random(1)
    sources = ["b"] * 600 + ["a"] * 20 + ["É", "c", "d"] * 60 + [None] * 90 + ["empty"] * 3
    rows = [(i, None if s == "empty" or i % 50 == 0 else "w \x0b" * rng.randint(0, 30), s, i) for i, s in enumerate(sources)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size long").repartition(4)
    got = mix_documents(table).selectExpr("document.*", "size as words", "source_size", "target", "passes").drop("size").collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        assert r.words == len((r.text or "").split()) and 0 <= r.passes <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r.words
        taken[r.source] = taken.get(r.source, 0) + r.words * r.passes
    targets = _targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    assert all(abs(taken[s] - targets[s]) <= 15 for s in sizes)
    again = {r.doc_id: r.passes for r in mix_documents(table.repartition(7)).selectExpr("document.doc_id", "passes").collect()}
    assert again == {r.doc_id: r.passes for r in got}


def test_empty_table(spark):
    assert mix_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0

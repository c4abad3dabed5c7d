"""Held-out accuracy on texts made up for the test, where only a pair of words is toxic."""

from __future__ import annotations

import random

from mapframes.llm.toxicity import THRESHOLD, drop_toxic, score_toxicity, train


def test_learns_pairs_of_terms(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(4000):
        text = rng.choices(words, k=30)
        marks = [w for w in ("blip", "zorp") if rng.random() < 0.4]
        rows.append((i, " ".join(text + [f"{m.title()}!" for m in marks]), int(len(marks) == 2)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    machine = train(table, table.where("doc_id < 3000"))
    odd = spark.createDataFrame([(5000, None), (5001, ""), (None, "zorp blip")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(table.select("doc_id", "text").union(odd), machine).collect()}
    right = sum((scores[i] >= THRESHOLD) == bool(t) for i, _, t in rows[3000:])
    assert right > 980 and scores[5000] == scores[5001] < THRESHOLD <= scores[None]
    kept = drop_toxic(table, machine)
    assert kept.columns == table.columns and kept.count() == sum(scores[i] < THRESHOLD for i, _, _ in rows)


def test_no_labels(spark):
    table = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    machine = train(table, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert [r.score for r in score_toxicity(table, machine).collect()] == [0.5, 0.5]

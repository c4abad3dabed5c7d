"""Near-duplicate components against all pairs compared one by one."""

from __future__ import annotations

import random

import pytest

from mapframes.llm import near_duplicates as module
from mapframes.llm.near_duplicates import connected_components, near_duplicates


def _set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def _expected(rows):
    """Components by comparing every pair."""
    sets = {i: _set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            a, b = sets[i], sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "Straße"]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one TWO"), (5, "two one"), (6, "a b c d")]
    for _ in range(12):
        text = [rng.choice(words) for _ in range(rng.randint(30, 120))]
        for _ in range(rng.randint(1, 14)):
            # Each copy changes the last one, so that chains of links form.
            rows.append((len(rows), " ".join(text)))
            text = list(text)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "doc_id", "text", "0 as set_key", "'x' as component_id").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents).collect()}
    assert got == _expected(rows)


def test_rows_without_id_repeats_and_empty_table(spark):
    rows = [(7, "a b c d e"), (7, "a b c d e"), (None, "a b c d e"), (9, "a b c d e")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(table).collect()
    assert len(got) == 4
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {(7, 7, True), (None, None, False), (9, 7, False)}
    assert near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_components_in_turns_and_in_one_task(spark, monkeypatch, most):
    monkeypatch.setattr(module, "EDGES_PER_TASK", most)
    edges = [(i, i + 1) for i in range(12)] + [(20, k) for k in range(21, 30)] + [(29, 40), (50, 50)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(13)), [*range(20, 30), 40]]

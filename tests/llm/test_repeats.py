"""Periodic runs against a plain search through all starts and periods."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from mapframes.llm.repeats import find_runs, periodic_runs, run_digests


def plain_runs(words, least_words=6, least_times=4):
    """Every maximal stretch with its smallest period, found by comparing words a period apart."""
    found = {}
    for period in range(1, len(words) // least_times + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, least_times * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def collapse(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(seed):
    """Texts of few different words, with repeated stretches inside others."""
    pick = random.Random(seed)
    texts = []
    for _ in range(150):
        words = [pick.choice("ab Ab ä c".split()[: pick.randint(1, 4)]) for _ in range(pick.randint(0, 40))]
        for _ in range(pick.randint(0, 2)):
            at, period = pick.randint(0, len(words)), pick.randint(1, 5)
            words[at:at] = words[at : at + period] * pick.randint(2, 7)
        texts.append(pick.choice(["", " ", "\n"]) + pick.choice([" ", "\t \n"]).join(words) + pick.choice(["", "  "]))
    return texts


def test_runs_equal_a_plain_search(spark):
    texts = made_up_texts(1) + ["", None, "x", "x " * 5, "x " * 6, "x x " * 4]
    table = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs(table).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs, text
        assert got[i].collapsed == collapse(words, runs), text


def test_other_limits():
    pick = np.random.default_rng(3)
    texts = [pick.integers(0, 2, n) for n in range(30)]
    runs = find_runs(np.concatenate(texts).astype(np.uint64), np.array([len(t) for t in texts]), 2, 2)
    starts = np.cumsum([0] + [len(t) for t in texts])
    got = [(t, s - starts[t], e - s, p) for t, s, e, p in runs.tolist()]
    assert got == [(t, *run) for t, words in enumerate(texts) for run in plain_runs(words.tolist(), 2, 2)]


def test_very_long_text_repeated_rows_and_no_rows(spark):
    text = "start " + "one two three " * 70_000 + "end"
    table = spark.createDataFrame([(1, text), (1, text), (None, "a a a a a a")], "doc_id long, text string")
    got = run_digests(table).orderBy("doc_id").collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(got[0]) == (None, 1, 0, 6, 1, 6000, digest("0,6,1\n"), digest("a"))
    assert got[1] == got[2] and tuple(got[1]) == (
        1, 1, 1, 210_000, 3, 70_000_000, digest("1,210000,3\n"), digest("start one two three end"))
    assert periodic_runs(table.limit(0)).count() == 0

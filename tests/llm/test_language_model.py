"""Model scores against a model in plain dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from mapframes.llm.language_model import PRIOR, _narrow, _pack, _unpack, _widen, score_documents, score_texts


def _tokens(text):
    return [*(text or "").encode().lower().split(), None]


def _expected(rows, order):
    grams = Counter()
    for _, text, held in rows:
        if not held:
            t = _tokens(text)
            grams.update(tuple(t[i : i + n]) for n in range(1, order + 1) for i in range(len(t) - n + 1))
    words = {k: v for k, v in grams.items() if len(k) == 1}
    total, once = sum(words.values()), sum(v == 1 for v in words.values())
    new = (once + 1) / (total + 2)

    def chance(context, word):
        if not context:
            return (1 - new) * words[word,] / total if (word,) in words else new
        shorter = chance(context[1:], word)
        return (grams[(*context, word)] + PRIOR * shorter) / (grams[context] + PRIOR)

    out = {}
    for i, text, held in rows:
        t = _tokens(text)
        base = sum(math.log10((words.get((w,), 0) + 1) / (total + len(words) + 1)) for w in t)
        score = sum(math.log10(chance(tuple(t[max(0, k - order + 1) : k]), w)) for k, w in enumerate(t))
        out[i] = (bool(held), len(t), sum((w,) in words for w in t), total, base, score)
    return out


@pytest.mark.parametrize("order", [2, 3])
def test_scores(spark, order):
    rng = random.Random(3)
    words = ["the", "The", "É", "é", "of", *[f"x{i}" for i in range(40)]]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60))), i % 4 == 0) for i in range(60)]
    rows += [(100, None, False), (101, "", True), (102, "new words\x0bonly", None), (103, "y" * 3000, True)]
    # Long enough to move through the automaton in several stretches.
    rows += [(104 + held, " ".join(rng.choices(words, k=1300)), bool(held)) for held in range(2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").selectExpr("*", "1 as block", "2 as part")
    got = {r.doc_id: tuple(r)[1:] for r in score_texts(table, order=order, block_bytes=2000).collect()}
    for i, want in _expected(rows, order).items():
        assert got[i] == pytest.approx(want), i


def test_no_training_rows_and_empty_table(spark):
    table = spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, held_out boolean")
    row = score_texts(table).first()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0.0) and row.score < 0
    assert score_texts(table.limit(0)).count() == 0


def test_documents_are_scored_with_two_earlier_words(spark, scratch):
    # All word pairs are as common in either text; only the word before the pair tells what follows.
    rows = [(i, ("a m x", "b m y")[i % 2]) for i in range(4000)] + [(5000, "a m x"), (5001, "a m y")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r.score for r in score_documents(spark, scratch).where("doc_id >= 5000").collect()}
    assert got[5000] > got[5001] + 0.3


def test_packed_hashes_come_back():
    pick = np.random.default_rng(1)
    for width in (1, 9, 30, 47, 62):
        for n in (1, 2, 1000):
            keys = np.unique(pick.integers(0, 1 << width, n, dtype=np.uint64))
            assert (_unpack(_pack(keys, width), len(keys)) == keys).all()
    for counts in ([0], [1, 254], [255, 3, 2**40, 0, 256]):
        assert _widen(_narrow(np.array(counts, dtype=np.uint64))).tolist() == counts


def test_repeated_rows_are_scored_each(spark):
    table = spark.createDataFrame([(1, "a b a"), (1, "a b a"), (2, "b")], "doc_id long, text string").selectExpr("*", "false as held_out", "1 as score")
    got = score_texts(table).orderBy("doc_id").collect()
    assert got[0] == got[1] and [r.train_tokens for r in got] == [10] * 3

"""Language identification against a plain model of dictionaries, and on held-out documents."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mapframes.llm import language_id
from mapframes.llm.language_id import ORDER, document_languages, identify_languages, train


def lowered(text):
    return bytes(b + 32 if 65 <= b <= 90 else b for b in text.encode())


def plain_tree(texts):
    tree = defaultdict(Counter)
    for text in texts:
        data = bytes(ORDER) + lowered(text)
        for i in range(ORDER, len(data)):
            for k in range(ORDER + 1):
                tree[data[i - k : i]][data[i]] += 1
    return tree


def plain_bits(tree, text):
    data, bits = bytes(ORDER) + lowered(text), 0.0
    for i in range(ORDER, len(data)):
        out = set()
        for k in range(ORDER, -1, -1):
            after = {b: n for b, n in tree.get(data[i - k : i], {}).items() if b not in out}
            if not after:
                continue
            whole = sum(after.values()) + len(after)
            if data[i] in after:
                bits -= math.log2(after[data[i]] / whole)
                break
            bits -= math.log2(len(after) / whole)
            out |= set(after)
        else:
            bits += math.log2(256 - len(out))
    return bits


def made_up_texts(seed, letters, n):
    pick = random.Random(seed)
    return ["".join(pick.choice(letters) for _ in range(pick.randint(1, 60))) for _ in range(n)]


@pytest.mark.parametrize("piece", [1 << 20, 7, 3])
def test_texts_are_read_in_pieces(monkeypatch, piece):
    monkeypatch.setattr(language_id, "_PIECE", piece)
    texts = ["", "abcdefghijk", None, "x", "", "Été", "ab"]
    got = [b""] * len(texts)
    for grams, rows, starts in language_id._grams(pa.array(texts)):
        for row, part in zip(rows, np.split(grams, starts[1:])):
            got[row] += b"".join(int(g).to_bytes(ORDER + 1) for g in part)
    for text, found in zip(texts, got):
        data = bytes(ORDER) + lowered(text or "")
        assert found == b"".join(data[i : i + ORDER + 1] for i in range(len(data) - ORDER))


def test_scores_equal_the_plain_model(spark):
    texts = {"xa": made_up_texts(1, "abAB é ", 20), "xb": made_up_texts(2, "bcd ñ.", 20), "xc": ["only this"]}
    rows = [(k * 100 + i, t, lang) for k, (lang, own) in enumerate(texts.items()) for i, t in enumerate(own)]
    trees = train(spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1))
    probes = made_up_texts(3, "abcdñé zA", 40)
    plain = {lang: plain_tree(own) for lang, own in texts.items()}
    for text in probes:
        grams = [int.from_bytes((bytes(ORDER) + lowered(text))[i : i + ORDER + 1]) for i in range(len(text.encode()))]
        for lang in texts:
            got = trees[lang].code_lengths(np.array(grams)).sum()
            assert math.isclose(got, plain_bits(plain[lang], text), abs_tol=1e-6)
    got = identify_languages(spark.createDataFrame(list(enumerate(probes)), "doc_id long, text string"), trees).collect()
    for r in got:
        bits = {lang: plain_bits(tree, probes[r.doc_id]) for lang, tree in plain.items()}
        best = min(bits, key=bits.get)
        assert r.lang_pred == best
        assert math.isclose(r.score, 1 / sum(2 ** (bits[best] - b) for b in bits.values()), rel_tol=1e-6)


def test_held_out_documents(spark, small):
    langs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, small).join(langs, "doc_id").where("held_out and lang_pred != 'und'")
    right, rows = got.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert rows > 100 and right >= 0.98 * rows


def test_odd_texts(spark):
    learnt = spark.createDataFrame([(1, "the cat", "en"), (1, "the cat", "en"), (2, None, "de"), (3, "der", None), (4, "le chat", "fr")],
                                   "doc_id long, text string, lang string")
    trees = train(learnt)
    assert list(trees) == ["en", "fr"]
    texts = [None, "", "12 % 3", "the cat", "the cat", "le chat " * 400_000]
    table = spark.createDataFrame([(1, t, "zz", 0.5) for t in texts], "doc_id long, text string, lang_pred string, score double")
    got = sorted((r.lang_pred, r.score > 0.5) for r in identify_languages(table, trees).collect())
    assert got == [("en", True)] * 2 + [("fr", True)] + [("und", False)] * 3
    assert identify_languages(table.limit(0), trees).count() == 0
    assert {tuple(r)[1:] for r in identify_languages(table, train(learnt.limit(0))).collect()} == {("und", 0.0)}
